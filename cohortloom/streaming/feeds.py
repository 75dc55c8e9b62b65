"""Streaming file sources and a checkpointed ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortloom.runtime import scratch_scope
from cohortloom.sources.csv_files import CSV_LOOKUP_OPTIONS
from cohortloom.sources.schemas import CSV_ARCHIVE, CSV_FILES, SCHEMAS

FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession,
    input_folder: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the rows of table ``name`` from Parquet files arriving in ``input_folder``."""
    schema = CSV_FILES if name == CSV_ARCHIVE else SCHEMAS[name]
    reader = spark.readStream.options(maxFilesPerTrigger=files_per_batch)
    return reader.schema(schema).parquet(input_folder)


def stream_csv_paths(
    spark: SparkSession, input_folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each CSV file arriving under ``input_folder``, without reading it."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **CSV_LOOKUP_OPTIONS
    )
    schema = "path string, modificationTime timestamp, length long, content binary"
    return reader.load(input_folder, "binaryFile", schema).select("path")


def start(
    stream: DataFrame,
    write_batch: Callable[[int, DataFrame], object],
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's ID and new or updated rows to ``write_batch``.

    The checkpoint is stored in ``output_folder``. On restart, an uncommitted batch is replayed with
    the same ID, so a ``write_batch`` that overwrites that ID's output has exactly-once semantics.
    The query triggers every ``interval``, such as '1 minute'. Without an interval, it processes all
    available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_id, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_folder}/stream_progress")
        .trigger(**trigger)
        .start()
    )
