"""Queries that fit a model on data as of a cutoff, then score and backtest on later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.dates import DEFAULT_SPLIT_DATE, month_start
from cohortloom.jobs.features import run_snapshots
from cohortloom.jobs.scoring import run_backtest, score_month, write_fitted_month
from cohortloom.jobs.segmentation import model_path
from cohortloom.models.segmentation import ModelOrigin, Segmentation
from cohortloom.operators.outcomes import HORIZON_MONTHS
from cohortloom.operators.rfms import filter_complete_customers
from cohortloom.runtime import make_unique_path, scratch_scope
from cohortloom.sources.schemas import ORDERS, PURCHASED_AT
from cohortloom.sources.tables import read_table


def _fit_and_save_model(
    snapshots: DataFrame, folder: str, output_folder: str, split_date: str
) -> str:
    """Fit a model on the ``split_date`` snapshot, save it and return its path."""
    spark = snapshots.sparkSession
    saved_model_path = model_path(output_folder, split_date)
    orders_at_cutoff = read_table(spark, folder, ORDERS).filter(
        F.col(PURCHASED_AT) <= month_start(split_date)
    )
    origin = ModelOrigin.at_latest(orders_at_cutoff, F.col(PURCHASED_AT), split_date)
    with scratch_scope(spark):
        baseline = filter_complete_customers(
            snapshots.filter(F.col("split_date") == split_date)
        )
        Segmentation(origin=origin).fit(baseline).save(saved_model_path)
    return saved_model_path


def apply_kept_model_job(
    spark: SparkSession,
    folder: str,
    split_date: str = DEFAULT_SPLIT_DATE,
    month: str = "2018-01",
) -> DataFrame:
    """Write and return segments for the training month and a later one scored without refitting."""
    output_folder = make_unique_path(spark, "scoring")
    snapshots = run_snapshots(spark, folder, output_folder, [split_date, month])
    saved_model_path = _fit_and_save_model(snapshots, folder, output_folder, split_date)
    scored_df = score_month(
        saved_model_path,
        snapshots.filter(F.col("split_date") == month),
        output_folder,
        month,
    )
    return write_fitted_month(spark, saved_model_path, output_folder).unionByName(
        scored_df
    )


def segment_outcome_backtest(
    spark: SparkSession,
    folder: str,
    split_date: str = DEFAULT_SPLIT_DATE,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Report each segment's purchases, spend and review scores in the months after the cutoff."""
    output_folder = make_unique_path(spark, "backtest")
    snapshots = run_snapshots(spark, folder, output_folder, [split_date])
    saved_model_path = _fit_and_save_model(snapshots, folder, output_folder, split_date)
    return run_backtest(spark, saved_model_path, folder, output_folder, horizon_months)
