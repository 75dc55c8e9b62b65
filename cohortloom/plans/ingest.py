"""Queries on delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.jobs.ingest import run_ingest
from cohortloom.runtime import make_unique_path
from cohortloom.sources.csv_files import read_deliveries
from cohortloom.sources.csv_records import get_accepted_records, parse_records
from cohortloom.sources.schemas import ORDERS, REVIEWS


def _read_accepted_records(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    return get_accepted_records(
        parse_records(read_deliveries(spark, folder)), table_name, "file_id"
    )


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job into a new folder and return its per-file report."""
    return run_ingest(spark, folder, make_unique_path(spark, "ingest")).drop(
        "file_name"
    )


def csv_scan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid order records with typed columns and their source file ID."""
    return _read_accepted_records(spark, folder, ORDERS)


def csv_scan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid review records, preserving free-text fields exactly."""
    return _read_accepted_records(spark, folder, REVIEWS)
