"""Measure feature, layout and cluster drift between the baseline and later customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.dates import month_of, month_start
from cohortloom.operators import quantiles
from cohortloom.operators.dbscan import dbscan
from cohortloom.operators.joins import listed
from cohortloom.operators.ordering import with_running_totals
from cohortloom.operators.validity import adjusted_rand_index, count_clusters
from cohortloom.runtime import materialize
from cohortloom.sources.schemas import NOISE, CUSTOMER_KEY, PURCHASED_AT

DEFAULT_THRESHOLD = 0.1
MIN_SHARE = 0.0001
SUMMARY_POINTS = 1000

# Recency is excluded from monthly drift checks: a later month is more recent by construction.
MONTHLY_FEATURES = ("frequency", "monetary", "review_score")


def _align_distributions(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return both cohorts' counts and running totals for every feature value in either cohort."""
    baseline_values, current_values = (
        quantiles.unpivot_features(cohort, features).withColumn(
            "is_current", F.lit(is_current)
        )
        for cohort, is_current in ((baseline, False), (current, True))
    )
    counts = (
        baseline_values.unionByName(current_values)
        .dropna()
        .groupBy("feature", "value")
        .agg(
            F.expr("count_if(NOT is_current) AS old"),
            F.expr("count_if(is_current) AS new"),
        )
    )
    count_columns = {"old": F.col("old"), "new": F.col("new")}
    return with_running_totals(counts, ["value"], count_columns, ["feature"])


def compare_distributions(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute counts, means, Kolmogorov-Smirnov (KS) distance and PSI for each feature.

    The population stability index (PSI) uses the baseline's deciles as bins, merging any that
    coincide. A value's bin is derived from the share of the baseline below it, so one cumulative
    pass yields both metrics.
    """
    old_share, new_share = (
        f"greatest(try_divide({side}, {side}_total), {MIN_SHARE})"
        for side in ("old", "new")
    )
    both_nonempty = "sum(old) > 0 AND sum(new) > 0"
    decile = F.expr(
        "least(9, 10 * (old_upto - old) div nullif(old_total, 0)) AS decile"
    )
    metrics = (
        _align_distributions(baseline, current, features)
        .groupBy("feature", "old_total", "new_total", decile)
        .agg(
            *(F.expr(f"sum({side}) AS {side}") for side in ("old", "new")),
            *(F.expr(f"sum({side} * value) AS {side}_sum") for side in ("old", "new")),
            F.expr(
                "max(abs(try_divide(old_upto, old_total) - try_divide(new_upto, new_total))) AS gap"
            ),
        )
        .groupBy("feature")
        .agg(
            F.expr("sum(old) AS nb_baseline"),
            F.expr("sum(new) AS nb_current"),
            F.expr("try_divide(sum(old_sum), sum(old)) AS baseline_mean"),
            F.expr("try_divide(sum(new_sum), sum(new)) AS current_mean"),
            F.expr("max(gap) AS ks"),
            F.expr(f"if({both_nonempty}, count_if(decile < 9) + 1, NULL) AS nb_bins"),
            F.expr(
                f"if({both_nonempty},"
                f" sum(({new_share} - {old_share}) * ln({new_share} / {old_share})), NULL) AS psi"
            ),
        )
    )
    all_features = listed(baseline.sparkSession, "feature", features)
    return all_features.join(metrics, "feature", "left").fillna(
        0, ["nb_baseline", "nb_current"]
    )


def layout_drift(
    baseline: DataFrame, current: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Run ``compare_distributions`` on each layout axis and add the distance between centroids."""
    per_axis = materialize(
        compare_distributions(baseline, current, axes).drop("nb_bins", "psi")
    )
    shift = per_axis.selectExpr(
        "sqrt(sum(pow(current_mean - baseline_mean, 2)))"
    ).scalar()
    return per_axis.withColumnRenamed("feature", "axis").withColumn(
        "centroid_shift", shift
    )


def with_purchase_month(customers: DataFrame) -> DataFrame:
    """Add ``purchase_month``, the month of each customer's last purchase."""
    return customers.withColumn("purchase_month", month_of(PURCHASED_AT))


def compute_monthly_ks_distances(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the full baseline per month and feature.

    The largest difference between the two empirical CDFs occurs at, or just below, one of the
    month's own values. The baseline is therefore joined on those values, not replicated per month.
    """
    base_cdf = _align_distributions(baseline, current, features).drop(
        "new", "new_upto", "new_total"
    )
    values = quantiles.unpivot_features(
        with_purchase_month(current), features, ["purchase_month"]
    )
    gap_at = "abs(nb_upto / nb_total - old_upto / old_total)"
    gap_below = "abs((nb_upto - nb) / nb_total - (old_upto - old) / old_total)"
    return (
        quantiles.compute_cumulative_counts(values, ["purchase_month", "feature"])
        .join(base_cdf.filter("old_total > 0"), ["feature", "value"])
        .groupBy("purchase_month", "feature")
        .agg(
            F.sum("nb").alias("nb_customers"),
            F.expr(f"max(greatest({gap_at}, {gap_below})) AS ks"),
        )
    )


def recommend_refresh(
    baseline: DataFrame, current: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each later month's KS distances and drift flag, and the first month to refit."""
    monthly_drift = materialize(
        compute_monthly_ks_distances(baseline, current, MONTHLY_FEATURES)
        .groupBy("purchase_month", "nb_customers")
        .agg(
            *(
                F.expr(f"max(if(feature = '{f}', ks, NULL)) AS ks_{f}")
                for f in MONTHLY_FEATURES
            ),
            (F.round(F.max("ks"), 9) > threshold).alias("drifted"),
        )
    )
    first_drifted_month = (
        monthly_drift.filter("drifted").agg(F.min("purchase_month")).scalar()
    )
    return monthly_drift.withColumn("refresh_month", first_drifted_month)


def summarize_distributions(
    customers: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Summarize each feature as a count (``nb_values``) and evenly spaced quantiles (``points``).

    The quantiles come from a mergeable sketch. Their CDF is within ``1 / SUMMARY_POINTS`` of the
    true CDF at every value, regardless of ties.
    """
    ranks = f"array({', '.join(str((n + 0.5) / SUMMARY_POINTS) for n in range(SUMMARY_POINTS))})"
    return (
        quantiles.unpivot_features(customers, features, by)
        .groupBy(*by, "feature")
        .agg(
            F.count("value").alias("nb_values"),
            F.expr(
                f"percentile_approx(value, {ranks}, {4 * SUMMARY_POINTS}) AS points"
            ),
        )
    )


def approximate_monthly_ks_distances(
    summary: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Approximate ``compute_monthly_ks_distances`` to within 0.002 from the baseline's summary."""
    keys = ["purchase_month", "feature", "nb_baseline", "nb_current"]
    monthly = summarize_distributions(
        with_purchase_month(current), features, ["purchase_month"]
    )
    rank_diff = F.sum(F.expr(f"if(place < {SUMMARY_POINTS}, 1, -1)")).over(
        Window.partitionBy(*keys).orderBy("value")
    )
    return (
        monthly.toDF("purchase_month", "feature", "nb_current", "new_points")
        .join(summary.withColumnRenamed("nb_values", "nb_baseline"), "feature")
        .selectExpr(*keys, "posexplode(concat(points, new_points)) AS (place, value)")
        .withColumn("lead", rank_diff)
        .groupBy(*keys)
        .agg((F.max(F.abs("lead")) / SUMMARY_POINTS).alias("approx_ks"))
    )


def recommend_refresh_from_summary(
    summary: DataFrame,
    current: DataFrame,
    split_date: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each later month's maximum KS distance from the baseline summary, with ``advice``.

    ``advice`` is 'refit' from the first month that exceeds the threshold onwards, and 'keep' before
    that. The model's age is 1 in the month of its cutoff.
    """
    first_day = F.concat("purchase_month", F.lit("-01")).cast("date")
    model_age = (
        F.months_between(first_day, month_start(split_date).cast("date")).cast("long")
        + 1
    )
    monthly = materialize(
        approximate_monthly_ks_distances(summary, current, MONTHLY_FEATURES)
        .groupBy(
            "purchase_month", model_age.alias("model_age"), "nb_baseline", "nb_current"
        )
        .agg(F.max("approx_ks").alias("max_ks"))
    )
    refit_age = (
        monthly.filter(F.round("max_ks", 9) > threshold)
        .agg(F.min("model_age"))
        .scalar()
    )
    return monthly.select(
        F.lit(split_date).alias("split_date"),
        "*",
        F.when(F.col("model_age") >= refit_age, "refit")
        .otherwise("keep")
        .alias("advice"),
        refit_age.alias("refit_after_months"),
    )


def compute_cluster_drift(
    assignments: DataFrame, axes: Sequence[str], eps: float, min_samples: int
) -> DataFrame:
    """Compare later customers' frozen ``cluster`` assignments with a fresh DBSCAN clustering.

    Returns one row for the 'all' period and one per month, each clustered independently.
    """
    customer_periods = assignments.select(
        CUSTOMER_KEY,
        *axes,
        F.col("cluster").alias("frozen"),
        F.explode(F.array(F.lit("all"), month_of(PURCHASED_AT))).alias("period"),
    )
    reclustered = dbscan(
        customer_periods, CUSTOMER_KEY, axes, eps, min_samples, ["period"]
    )
    counts = reclustered.groupBy("period").agg(
        F.count("*").alias("nb_customers"),
        count_clusters("frozen").alias("frozen_clusters"),
        count_clusters().alias("fresh_clusters"),
        F.count_if(F.col("frozen") == NOISE).alias("frozen_noise"),
        F.count_if(F.col("cluster") == NOISE).alias("fresh_noise"),
    )
    return (
        counts.join(
            adjusted_rand_index(reclustered, "frozen", "cluster", ["period"]), "period"
        )
        .join(listed(assignments.sparkSession, "period", ["all"]), "period", "full")
        .select("period", "nb_customers", "ari", *counts.columns[2:])
        .fillna({"ari": 1})
        .fillna(0)
    )


def compute_cluster_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute customer counts and shares for each cluster transition between two fits.

    ``cluster_before`` is null for customers who appear only in the later fit.
    """
    transitions = (
        after.select(CUSTOMER_KEY, F.col("cluster").alias("cluster_after"))
        .join(
            before.select(CUSTOMER_KEY, F.col("cluster").alias("cluster_before")),
            CUSTOMER_KEY,
            "left",
        )
        .groupBy("cluster_before", "cluster_after")
        .agg(F.count("*").alias("nb_customers"))
    )
    # Each window partition holds one row per later cluster, regardless of the customer count.
    source_total = F.sum("nb_customers").over(Window.partitionBy("cluster_before"))
    return transitions.withColumn("share", F.col("nb_customers") / source_total)
