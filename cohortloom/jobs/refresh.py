"""Model refresh job: recommend for each month whether to keep or refit a cutoff's model.

The baseline is read once and summarized as 1,000 values per feature. Subsequent recommendations
need only that summary and the customers with purchases after the cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.dates import validate_month, month_start
from cohortloom.operators import drift
from cohortloom.operators.rfms import filter_complete_customers
from cohortloom.runtime import scratch_scope
from cohortloom.sources.schemas import PURCHASED_AT
from cohortloom.sources.storage import (
    read_json_document,
    write_json_document,
    write_json_lines,
    write_table,
)

_MANIFEST = "_summary.json"


def _summary_path(summaries_folder: str, split_date: str) -> str:
    return f"{summaries_folder}/{validate_month(split_date)}"


def write_summary(rfms: DataFrame, summaries_folder: str, split_date: str) -> None:
    """Overwrite the cutoff's summary of customers who last purchased at or before the cutoff."""
    path = _summary_path(summaries_folder, split_date)
    baseline = filter_complete_customers(rfms).filter(
        F.col(PURCHASED_AT) <= month_start(split_date)
    )
    write_table(drift.summarize_distributions(baseline, drift.MONTHLY_FEATURES), path)
    write_json_document(
        rfms.sparkSession, f"{path}/{_MANIFEST}", {"split_date": split_date}
    )


def _read_summary(
    spark: SparkSession, summaries_folder: str, split_date: str
) -> DataFrame:
    path = _summary_path(summaries_folder, split_date)
    manifest = read_json_document(spark, f"{path}/{_MANIFEST}")
    if not manifest:
        raise FileNotFoundError(f"No finished baseline summary in {path}")
    if manifest["split_date"] != split_date:
        raise ValueError(
            f"{path} summarizes the cutoff {manifest['split_date']}, not {split_date}"
        )
    return spark.read.parquet(path)


def run_refresh_advice(
    rfms: DataFrame,
    summaries_folder: str,
    output_folder: str,
    split_date: str,
    threshold: float = drift.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Overwrite and return ``refresh_advice/<cutoff>``. ``rfms`` need not include the baseline."""
    summary = _read_summary(rfms.sparkSession, summaries_folder, split_date)
    current = filter_complete_customers(rfms).filter(
        F.col(PURCHASED_AT) > month_start(split_date)
    )
    with scratch_scope(rfms.sparkSession):
        recommendations = drift.recommend_refresh_from_summary(
            summary, current, split_date, threshold
        )
        return write_json_lines(
            recommendations, f"{output_folder}/refresh_advice/{split_date}"
        )
