"""Monitoring job: check a saved model for data, embedding and cluster drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.dates import DEFAULT_SPLIT_DATE, validate_month
from cohortloom.jobs.segmentation import model_path
from cohortloom.models.segmentation import SegmentationModel
from cohortloom.operators import drift
from cohortloom.operators.rfms import split_cohorts
from cohortloom.operators.validity import adjusted_rand_index
from cohortloom.runtime import run_concurrently, scratch_scope
from cohortloom.sources.schemas import FEATURES, CUSTOMER_KEY
from cohortloom.sources.storage import read_committed_table, write_json_lines


def report_layout_drift(
    baseline: DataFrame,
    placed: DataFrame,
    axes: Sequence[str],
    output_folder: str,
    split_date: str,
) -> DataFrame:
    """Write and return ``layout_drift/<cutoff>``: embedding drift of ``placed`` from ``baseline``."""
    metrics = drift.layout_drift(baseline, placed, axes)
    return write_json_lines(
        metrics, f"{output_folder}/layout_drift/{validate_month(split_date)}"
    )


def _label_agreement(model: SegmentationModel, placed: DataFrame) -> DataFrame:
    """Return the adjusted Rand index of frozen vs. refitted labels for post-cutoff customers."""
    frozen_labels, refit_labels = run_concurrently(
        placed.sparkSession,
        [partial(model.assign, placed), partial(model.recluster, placed)],
    )
    joined = refit_labels.join(
        frozen_labels.select(CUSTOMER_KEY, F.col("cluster").alias("frozen")),
        CUSTOMER_KEY,
    )
    return adjusted_rand_index(joined, "frozen", "cluster")


def run_drift_monitor(
    spark: SparkSession,
    rfms_path: str,
    output_folder: str,
    split_date: str = DEFAULT_SPLIT_DATE,
    threshold: float = drift.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write and return ``drift_reports/<cutoff>``: a row per feature and axis, plus one for labels.

    The model is loaded from ``output_folder``, the clustering job's output, and is not modified.
    Recency is measured from the model's reference timestamp, even if the table was refreshed later.
    """
    model = SegmentationModel.load(spark, model_path(output_folder, split_date))
    with scratch_scope(spark):
        rfms = model.with_own_recency(read_committed_table(spark, rfms_path))
        baseline, current = split_cohorts(rfms, split_date)
        current_embedding = model.place(current.select(CUSTOMER_KEY, *FEATURES))
        embedding_args = model.baseline, current_embedding, model.settings.axes
        data_drift, embedding_drift, label_agreement = run_concurrently(
            spark,
            [
                partial(drift.compare_distributions, baseline, current, FEATURES),
                partial(
                    report_layout_drift, *embedding_args, output_folder, split_date
                ),
                partial(_label_agreement, model, current_embedding),
            ],
        )
        is_comparable = "nb_baseline > 0 AND nb_current > 0"
        report = (
            data_drift.selectExpr(
                "'data' AS drift_kind", "feature AS subject", "ks AS statistic"
            )
            .union(embedding_drift.selectExpr("'embedding'", "axis", "ks"))
            .union(label_agreement.selectExpr("'cluster'", "'labels'", "1 - ari"))
            .withColumn("nb_baseline", baseline.agg(F.count("*")).scalar())
            .withColumn("nb_current", current.agg(F.count("*")).scalar())
            .withColumn("statistic", F.expr(f"if({is_comparable}, statistic, NULL)"))
            .select("drift_kind", "subject", "nb_baseline", "nb_current", "statistic")
            .withColumn("drifted", F.col("statistic") > threshold)
        )
        return write_json_lines(report, f"{output_folder}/drift_reports/{split_date}")
