"""Streaming ingestion of CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.jobs.ingest import FILE_REPORT, QUARANTINE, ingest_files
from cohortloom.sources.csv_files import read_csv_files, split_large_files
from cohortloom.sources.tables import read_shop, table_path
from cohortloom.streaming.feeds import start


def start_ingest(
    files: DataFrame, output_folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each micro-batch of files to the ingest job's outputs as a separate partition.

    ``files`` is either the result of ``stream_csv_paths``, whose batches hold a bounded number of
    file paths, or a stream of the archive table.
    """

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        if "content" in batch_df.columns:
            file_blocks = split_large_files(batch_df)
        else:
            file_blocks = read_csv_files(
                batch_df.sparkSession, [row.path for row in batch_df.collect()]
            )
        ingest_files(file_blocks, output_folder, f"batch={batch_id}")

    return start(files, write_batch, output_folder, interval)


def summarize_ingest(spark: SparkSession, output_folder: str) -> DataFrame:
    """Count files, accepted and rejected records, and distinct IDs per layout in the stored output."""

    def count_by_layout(name: str, count_col: str) -> DataFrame:
        df = spark.read.schema("layout string").parquet(table_path(output_folder, name))
        return df.groupBy("layout").agg(F.count("*").alias(count_col))

    id_dfs = (
        table.select(F.lit(name).alias("layout"), table[0].alias("id"))
        for name, table in read_shop(spark, output_folder).by_name().items()
    )
    accepted_counts = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("layout")
        .agg(F.count("*").alias("nb_accepted"), F.count_distinct("id").alias("nb_ids"))
    )
    return (
        count_by_layout(FILE_REPORT, "nb_files")
        .join(accepted_counts, "layout", "left")
        .join(count_by_layout(QUARANTINE, "nb_rejected"), "layout", "left")
        .select("layout", "nb_files", "nb_accepted", "nb_rejected", "nb_ids")
        .fillna(0)
    )
