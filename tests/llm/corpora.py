"""Helpers for building small test corpora. All words and texts are synthetic."""

import os
import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = "ba ke di lo mu ne pa ri so tu ve wi".split()

# Column names that the operators use internally, plus names that require quoting.
COLLIDING_COLUMNS = (
    "row key text_hash serial votes label keep node group length ids pool _spare0 _SPARE1 _salt"
    " count rank_no a.b"
).split()


def words(rng, nb_words, syllables=SYLLABLES):
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(nb_words)
    ]


def generate_text(seed, nb_words, syllables=SYLLABLES):
    return " ".join(words(random.Random(seed), nb_words, syllables))


def apply_random_edits(rng, text, nb_edits):
    """Return the text with random word insertions, deletions and substitutions."""
    tokens = text.split()
    for _ in range(nb_edits):
        pos = rng.randrange(len(tokens))
        nb_inserted, nb_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        tokens[pos : pos + nb_deleted] = [f"x{rng.randrange(10**6)}"] * nb_inserted
    return " ".join(tokens)


def make_edge_case_rows(first_id=9000):
    """Return rows with nulls, blanks, non-ASCII and very long text, and duplicate ids and rows."""
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "12 + 34 = 46!",
        "Ǆ İß 😀 é\0",
        "日本語の文章です。",
    ]
    texts += ["y" * 5000, generate_text(1, 120_000)]
    duplicates = [(first_id - 1, generate_text(2, 30))] * 3 + [
        (first_id - 1, generate_text(3, 30))
    ]
    return [
        *enumerate(texts, first_id),
        *duplicates,
        (None, generate_text(4, 30)),
        (None, generate_text(2, 30)),
    ]


def create_docs_df(spark, rows, nb_partitions=3, id_name="doc_id", more=()):
    """Create a DataFrame with id and text columns, plus the string columns named in ``more``."""
    schema = pa.schema(
        [(id_name, pa.int64()), *((name, pa.string()) for name in ("text", *more))]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(nb_partitions)


def add_colliding_columns(docs, *more):
    """Add literal columns whose names may collide with the operators' internal columns."""
    return docs.withColumns({name: F.lit(name) for name in (*COLLIDING_COLUMNS, *more)})


def colliding_columns_preserved(rows):
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def id_sort_key(doc_id):
    return doc_id is None, doc_id


def assign_fold(doc_id, nb_folds):
    return zlib.crc32(str(doc_id).encode()) % nb_folds


def read_parquet_rows(data_dir, table_name="documents"):
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def database(data_dir):
    connection = duckdb.connect()
    connection.read_parquet(os.path.join(data_dir, "documents.parquet")).create_view(
        "documents"
    )
    return connection


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
