"""Corpus operators exposed as full-table queries with the signature ``query(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.batches import use_small_batches
from cohortloom.llm.context_tree import score_texts
from cohortloom.llm.decontamination import find_benchmark_items
from cohortloom.llm.documents import sanitize_text
from cohortloom.llm.exact_dedup import DigestIndex
from cohortloom.llm.html_text import extract_text
from cohortloom.llm.jaccard_join import similarity_classes
from cohortloom.llm.language_id import fit_language_profiles
from cohortloom.llm.line_dedup import drop_repeated_lines
from cohortloom.llm.packing import pack_pieces
from cohortloom.llm.sharding import assign_shards
from cohortloom.llm.tokens import tokenize_into_pieces
from cohortloom.llm.toxicity import train_toxicity_model
from cohortloom.runtime import scratch_folder
from cohortloom.sources.tables import table_path

NB_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Enable small batches and read ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    use_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, nb_folds: int) -> Column:
    """Return a ``held_out`` flag that is true when ``crc32(doc_id) % nb_folds == fold``."""
    doc_fold = F.crc32(F.col("doc_id").cast("string")) % nb_folds
    return doc_fold.eqNullSafe(fold).alias("held_out")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 equal shards and return their positions, sizes and checksums."""
    return assign_shards(read_corpus_table(spark, data_dir), NB_SHARDS).select(
        "doc_id",
        (F.octet_length(sanitize_text()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(sanitize_text()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    profiles = fit_language_profiles(docs.filter(~held_out))
    return profiles.predict(docs).select("doc_id", held_out, "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select("doc_id", held_out, "score", "predicted")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity cluster and its number of near-duplicates."""
    return similarity_classes(read_corpus_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum and position in a packed sequence."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       text_sha256
FROM digests
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY length DESC, doc_id)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and return the deduplication result for each."""
    index = DigestIndex(spark, scratch_folder(spark))
    dedup_results = index.add(read_corpus_table(spark, data_dir))
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's title and visible text."""
    pages = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "title", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark ``matches``, with the closest expanded into columns."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    match_results = find_benchmark_items(read_corpus_table(spark, data_dir), benchmark)
    nb_items = F.size("matches")
    best_match = F.get("matches", 0)
    match_fields = ("item_id", "distance", "start_word", "end_word")
    return match_results.select(
        "doc_id",
        (nb_items > 0).alias("contaminated"),
        nb_items.alias("n_items"),
        *(best_match[name].alias(name) for name in match_fields),
        "matches",
    )


REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
judged AS (
    SELECT *,
           length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    return drop_repeated_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitize_text(), 256).alias("kept_sha256"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under context trees trained on 80% of the documents."""
    held_out = in_fold(1, 5)
    scores = score_texts(read_corpus_table(spark, data_dir), learn_from=~held_out)
    return scores.select("doc_id", held_out, *scores.columns[1:])
