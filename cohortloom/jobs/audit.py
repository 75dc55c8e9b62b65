"""Audit job: run consistency checks across the five source tables and write the failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.audit import check_orders, summarize_checks, flagged_orders
from cohortloom.runtime import materialize, scratch_scope
from cohortloom.sources.storage import write_table
from cohortloom.sources.tables import read_shop


def run_audit(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Write ``flagged_orders``, partitioned by check, and ``audit_report``; return the report.

    The job fails before writing any output if a table is missing a required column.
    """
    shop = read_shop(spark, input_folder)
    with scratch_scope(spark):
        check_results = materialize(check_orders(shop))
        write_table(
            flagged_orders(check_results),
            f"{output_folder}/flagged_orders",
            ["check_name"],
        )
        return write_table(
            summarize_checks(check_results), f"{output_folder}/audit_report"
        )
