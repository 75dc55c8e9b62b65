"""Ingest job: load CSV files into five typed tables, a quarantine table and a file report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortloom.runtime import run_concurrently, materialize, scratch_scope
from cohortloom.sources.csv_files import read_deliveries
from cohortloom.sources.csv_records import (
    get_accepted_records,
    build_file_report,
    parse_records,
    get_rejected_records,
)
from cohortloom.sources.schemas import SCHEMAS
from cohortloom.sources.storage import write_table
from cohortloom.sources.tables import table_path

QUARANTINE = "rejected_records"
FILE_REPORT = "ingested_files"


def ingest_files(
    files: DataFrame, output_folder: str, partition: str = ""
) -> DataFrame:
    """Parse ``files`` once and overwrite the seven output tables, or the given ``partition`` of each.

    Returns the written file report.
    """
    spark = files.sparkSession
    with scratch_scope(spark):
        records = materialize(parse_records(files), partition_by="layout")
        outputs = {name: get_accepted_records(records, name) for name in SCHEMAS}
        outputs |= {
            QUARANTINE: get_rejected_records(records),
            FILE_REPORT: build_file_report(records),
        }
        write_tasks = [
            partial(write_table, df, f"{table_path(output_folder, name)}/{partition}")
            for name, df in outputs.items()
        ]
        return run_concurrently(spark, write_tasks)[-1]


def run_ingest(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Ingest a folder of CSV files into a folder of tables for downstream jobs."""
    return ingest_files(read_deliveries(spark, input_folder), output_folder)
