"""Each pipeline stage processes the previous stage's output. The corpus is synthetic."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_rows
from tests.llm import corpora, test_line_dedup
from tests.llm.test_packing import compute_expected_pieces
from tests.llm.test_toxicity import SYNTHETIC_TOXIC_WORDS, make_docs_with_toxic_words

BENCHMARK_ITEM = corpora.generate_text(700, 30)


def write_tables(spark, folder, rows, labels):
    docs = corpora.create_docs_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    tables = {
        "documents": corpora.add_colliding_columns(
            docs, "n_lines", "score", "kept", "matches"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": corpora.create_docs_df(
            spark, [(0, BENCHMARK_ITEM)], id_name="item_id"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_filters_injected_bad_records_and_packs_clean_text(spark, tmp_path):
    rng = random.Random(3)
    original = corpora.generate_text(701, 200)
    rows = [
        (n, f"{text}\nall rights reserved")
        for n, text in make_docs_with_toxic_words(200, SYNTHETIC_TOXIC_WORDS)
    ]
    rows += [(300, original), (301, corpora.apply_random_edits(rng, original, 2))]
    rows += [
        (
            302,
            f"{corpora.generate_text(702, 50)} {corpora.apply_random_edits(rng, BENCHMARK_ITEM, 3)}",
        )
    ]
    rows += [(303, None), (304, ""), (305, original), (None, "no id"), (306, "twice")]
    labels = [(n, int(n % 5 == 0)) for n in range(120)]
    folder = write_tables(spark, tmp_path, [*rows, rows[-1]], labels)

    non_toxic_rows = [row for row in rows if row[0] not in range(0, 200, 5)]
    line_deduped_rows = [
        row[:2] for row in test_line_dedup.brute_force_line_dedup(non_toxic_rows)
    ]
    assert dict(line_deduped_rows)[1].endswith("reserved") and not dict(
        line_deduped_rows
    )[2].endswith("reserved")
    expected_rows = [
        row for row in line_deduped_rows if row[0] not in (301, 302, 304, 305)
    ]
    packed = corpus_pipeline.run(spark, folder)
    assert_rows(
        packed.drop("sequence_id", "offset"), compute_expected_pieces(expected_rows)
    )


def test_line_dedup_preserves_columns_and_recomputes_n_chars(spark):
    rows = [(1, "a repeated line", "15", "own"), (2, "é\na repeated line", "17", "own")]
    docs = corpora.create_docs_df(spark, rows, more=["n_chars", "n_lines"])
    expected = [(1, "a repeated line", 15, "own"), (2, "é", 1, "own")]
    assert_rows(corpus_pipeline.remove_repeated_lines(spark, docs, ""), expected)


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
