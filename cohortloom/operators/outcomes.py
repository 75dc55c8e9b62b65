"""Segment evaluation: purchase outcomes after the split date and stability across seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.dates import month_start
from cohortloom.operators.joins import join_counted
from cohortloom.runtime import materialize, materialize_with_count
from cohortloom.sources.schemas import NOISE, CUSTOMER_KEY, PURCHASED_AT

HORIZON_MONTHS = 6


def filter_orders_in_horizon(
    orders: DataFrame, split_date: str, horizon_months: int
) -> DataFrame:
    """Return orders in the horizon from the split month's start (start excluded, end included)."""
    if horizon_months < 1:
        raise ValueError("The horizon must be at least one month")
    start = month_start(split_date)
    purchased_at = F.col(PURCHASED_AT)
    end = start + F.make_ym_interval(months=F.lit(horizon_months))
    return orders.filter((purchased_at > start) & (purchased_at <= end))


def compute_segment_outcomes(labels: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate returning customers and their later orders, spend and review score per ``cluster``.

    ``lift`` is the cluster's return rate divided by that of all labelled customers.
    """
    measures = ["nb_orders", "monetary", "score_tenths", "nb_scored"]
    customer_totals = purchases.groupBy(CUSTOMER_KEY).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    segments = materialize(
        labels.select(CUSTOMER_KEY, "cluster")
        .join(customer_totals, CUSTOMER_KEY, "left")
        .groupBy("cluster")
        .agg(
            F.expr("count(*) AS nb_customers"),
            F.expr("count(nb_orders) AS nb_returning"),
            F.expr("zeroifnull(sum(nb_orders)) AS nb_orders"),
            F.expr("count(nb_orders) / count(*) AS return_rate"),
            F.expr("double(zeroifnull(sum(monetary))) AS later_monetary"),
            F.expr(
                "try_divide(sum(score_tenths), 10 * sum(nb_scored)) AS later_review_score"
            ),
        )
    )
    overall_return_rate = segments.selectExpr(
        "sum(nb_returning) / sum(nb_customers)"
    ).scalar()
    lift = F.try_divide("return_rate", overall_return_rate).alias("lift")
    return segments.select(*segments.columns[:5], lift, *segments.columns[5:])


def compute_segment_stability(labels: DataFrame, nb_seeds: int) -> DataFrame:
    """Compute ``nb_customers`` and cross-seed ``stability`` per ``seed`` and ``cluster``.

    ``stability`` is the cluster's highest Jaccard similarity to any cluster of another seed,
    averaged over the other seeds (Hennig, 2007). Noise is excluded.
    """
    members = labels.filter(F.col("cluster") != NOISE).select(
        "seed", "cluster", CUSTOMER_KEY
    )
    cluster_key = ["seed", "cluster"]
    other_key = ["other_seed", "other_cluster"]
    sizes, nb_clusters = materialize_with_count(members.groupBy(*cluster_key).count())
    intersections = materialize(
        members.join(members.toDF(*other_key, CUSTOMER_KEY), CUSTOMER_KEY)
        .filter("seed != other_seed")
        .groupBy(*cluster_key, *other_key)
        .count()
    )
    for key, size_col in ((cluster_key, "size"), (other_key, "other_size")):
        intersections = join_counted(
            intersections, sizes.toDF(*key, size_col), nb_clusters, key
        )
    overlaps = (
        intersections.groupBy(*cluster_key, "other_seed")
        .agg(F.expr("max(count / (size + other_size - count)) AS overlap"))
        .groupBy(*cluster_key)
        .agg(F.sum("overlap").alias("overlaps"))
    )
    return sizes.join(overlaps, cluster_key, "left").selectExpr(
        *cluster_key,
        "count AS nb_customers",
        f"zeroifnull(overlaps) / {nb_seeds - 1} AS stability",
    )
