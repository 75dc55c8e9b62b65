"""Queries that detect drift from the baseline and identify when it began."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.dates import DEFAULT_SPLIT_DATE
from cohortloom.jobs.monitoring import report_layout_drift, run_drift_monitor
from cohortloom.jobs.refresh import run_refresh_advice, write_summary
from cohortloom.jobs.segmentation import model_path
from cohortloom.models.scaling import SCALED_FEATURES
from cohortloom.models.segmentation import WITHOUT_LAYOUT, Segmentation, fit_at_cutoff
from cohortloom.operators import drift
from cohortloom.operators.drift import DEFAULT_THRESHOLD
from cohortloom.operators.layout import AXES
from cohortloom.operators.rfms import BASELINE, cohort
from cohortloom.plans.customers import BASELINE_CUTOFF_SQL, read_cohorts
from cohortloom.plans.embedding import embed_cohorts
from cohortloom.plans.segmentation import store_active_reviewers
from cohortloom.runtime import run_concurrently, materialize, make_unique_path
from cohortloom.sources.schemas import FEATURES
from cohortloom.sources.storage import write_table


def feature_drift(
    spark: SparkSession, folder: str, split_date: str = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov (KS) distance and PSI between the two cohorts."""
    metrics = drift.compare_distributions(
        *read_cohorts(spark, folder, split_date), FEATURES
    )
    return metrics.drop("baseline_mean", "current_mean")


FEATURE_DRIFT_SQL = f"WITH people AS ({BASELINE_CUTOFF_SQL})" + " UNION ALL ".join(f"""
    FROM (
        WITH cells AS (SELECT {name} AS v, cohort = 'baseline' AS old FROM people),
        sizes AS (SELECT count(*) FILTER (old) AS n, count(*) FILTER (NOT old) AS m FROM cells),
        steps AS (
            SELECT v, count(*) FILTER (old) OVER (ORDER BY v) AS b,
                   count(*) FILTER (NOT old) OVER (ORDER BY v) AS c
            FROM cells
        ),
        edges AS (
            SELECT DISTINCT min(v) AS edge FROM steps, sizes, range(1, 10) t(k)
            WHERE 10 * b >= k * n GROUP BY k
        ),
        bins AS (
            SELECT greatest(count(*) FILTER (old) / nullif(n, 0), 0.0001) AS b,
                   greatest(count(*) FILTER (NOT old) / nullif(m, 0), 0.0001) AS c
            FROM (SELECT old, (SELECT count(*) FROM edges WHERE edge < v) AS bin FROM cells), sizes
            GROUP BY bin, n, m
        )
        SELECT '{name}' AS feature, n AS nb_baseline, m AS nb_current,
               if(n * m > 0, (SELECT max(abs(b / n - c / m)) FROM steps), NULL) AS ks,
               if(n * m > 0, (SELECT count(*) + 1 FROM edges), NULL) AS nb_bins,
               if(n * m > 0, (SELECT sum((c - b) * ln(c / b)) FROM bins), NULL) AS psi
        FROM sizes
    )
    """ for name in FEATURES)


def refresh_recommendation(
    spark: SparkSession,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
    split_date: str = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Compare each post-cutoff month with the baseline and find the first that needs a refit."""
    return drift.recommend_refresh(*read_cohorts(spark, folder, split_date), threshold)


MONTHLY_DISTANCES_SQL = f"""
WITH people AS (
    SELECT *, cohort = 'baseline' AS old, strftime(order_purchase_timestamp, '%Y-%m') AS month
    FROM ({BASELINE_CUTOFF_SQL})
), paired AS (
    FROM people JOIN (SELECT DISTINCT month AS purchase_month FROM people WHERE NOT old)
    ON old OR month = purchase_month
)
""" + " UNION ALL ".join(
    f"""
    SELECT purchase_month, '{name}' AS feature, n AS nb_baseline, m AS nb_current,
           max(abs(b / n - c / m)) AS ks
    FROM (
        SELECT purchase_month,
               count(*) FILTER (old) OVER everyone AS n, count(*) FILTER (old) OVER below AS b,
               count(*) OVER everyone - n AS m, count(*) OVER below - b AS c
        FROM paired
        WINDOW everyone AS (PARTITION BY purchase_month),
               below AS (PARTITION BY purchase_month ORDER BY {name})
    ) WHERE n > 0 GROUP BY purchase_month, n, m
    """ for name in FEATURES
)
REFRESH_RECOMMENDATION_SQL = f"""
SELECT *, min(purchase_month) FILTER (drifted) OVER () AS refresh_month
FROM (
    SELECT purchase_month, nb_current AS nb_customers,
           max(ks) FILTER (feature = 'frequency') AS ks_frequency,
           max(ks) FILTER (feature = 'monetary') AS ks_monetary,
           max(ks) FILTER (feature = 'review_score') AS ks_review_score,
           round(max(ks), 9) > 0.1 AS drifted
    FROM ({MONTHLY_DISTANCES_SQL}) WHERE feature <> 'recency' GROUP BY purchase_month, nb_current
)
"""


def approx_feature_drift(
    spark: SparkSession, folder: str, split_date: str = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Estimate each post-cutoff month's KS distances from a compact saved baseline summary."""
    baseline, current = read_cohorts(spark, folder, split_date)
    path = f"{make_unique_path(spark, 'monitoring')}/baseline_summary"
    summary = write_table(drift.summarize_distributions(baseline, FEATURES), path)
    return drift.approximate_monthly_ks_distances(summary, current, FEATURES)


def embedding_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the current cohort's drift along each axis of the baseline embedding."""
    baseline, current = embed_cohorts(spark, folder)
    return report_layout_drift(
        baseline,
        current,
        AXES,
        make_unique_path(spark, "monitoring"),
        DEFAULT_SPLIT_DATE,
    )


def cluster_drift(
    spark: SparkSession, folder: str, split_date: str = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Compare predicted segments with a reclustering of the current cohort, overall and monthly."""
    baseline, current = read_cohorts(spark, folder, split_date)
    model = Segmentation(WITHOUT_LAYOUT).fit(baseline)
    assignments = materialize(model.assign(model.place(current.drop("cohort"))))
    return drift.compute_cluster_drift(
        assignments, SCALED_FEATURES, model.settings.eps, model.settings.min_samples
    )


def segment_migration(
    spark: SparkSession,
    folder: str,
    before: str = DEFAULT_SPLIT_DATE,
    after: str = "2018-03",
) -> DataFrame:
    """Report how segments split, merge and gain customers when refitted at a later cutoff."""
    later_baseline, _ = read_cohorts(spark, folder, after)
    fit = Segmentation(WITHOUT_LAYOUT).fit
    models = run_concurrently(
        spark,
        [
            partial(fit, later_baseline.filter(cohort(before) == BASELINE)),
            partial(fit, later_baseline),
        ],
    )
    return drift.compute_cluster_migration(*(model.baseline for model in models))


def drift_monitor_job(
    spark: SparkSession,
    folder: str,
    split_date: str = DEFAULT_SPLIT_DATE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Fit and save a baseline model, run the monitoring job on it and return the saved report."""
    output_folder = make_unique_path(spark, "monitoring")
    rfms_path = store_active_reviewers(spark, folder, output_folder)
    fit_at_cutoff(spark.read.parquet(rfms_path), split_date).save(
        model_path(output_folder, split_date)
    )
    return run_drift_monitor(spark, rfms_path, output_folder, split_date, threshold)


def refresh_advice_job(
    spark: SparkSession,
    folder: str,
    split_dates: Sequence[str] = ("2017-09", "2017-12", "2018-03"),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write each cutoff's baseline summary, then write and return its monthly refresh advice."""
    output_folder = make_unique_path(spark, "refresh")
    rfms = spark.read.parquet(store_active_reviewers(spark, folder, output_folder))

    def run_for_cutoff(split_date: str) -> DataFrame:
        write_summary(rfms, f"{output_folder}/summaries", split_date)
        return run_refresh_advice(
            rfms, f"{output_folder}/summaries", output_folder, split_date, threshold
        )

    advice_dfs = run_concurrently(
        spark, [partial(run_for_cutoff, month) for month in sorted(set(split_dates))]
    )
    return reduce(DataFrame.unionByName, advice_dfs)
