"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the documents output by the previous stage, and the folder containing
the input tables. All but the last preserve their input columns. See each stage's operator for how
it handles nulls, duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.decontamination import drop_contaminated
from cohortloom.llm.jaccard_join import drop_near_duplicates
from cohortloom.llm.line_dedup import drop_repeated_lines
from cohortloom.llm.packing import assemble_sequences, pack_pieces
from cohortloom.llm.queries import NB_SHARDS, read_corpus_table
from cohortloom.llm.sharding import assign_shards, write_shards
from cohortloom.llm.tokens import tokenize_into_pieces
from cohortloom.llm.toxicity import train_toxicity_model
from cohortloom.runtime import materialize, materialize_with_cleanup
from cohortloom.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and ``labels``, then drop the documents it flags."""
    return train_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars`` if present."""
    deduplicated_docs = drop_repeated_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return deduplicated_docs
    return deduplicated_docs.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near-exact match of a ``benchmark`` item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and store its training sequences in shuffled shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument("--shards", type=int, default=NB_SHARDS)
    parser.add_argument("--seed", type=int, default=0)
    args = parser.parse_args()
    sequences = materialize(assemble_sequences(run(build_session(), args.tables)))
    write_shards(
        assign_shards(sequences, args.shards, args.seed, "sequence_id"), args.output
    )


if __name__ == "__main__":
    main()
