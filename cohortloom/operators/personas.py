"""Marketing outputs for segments: profiles, personas, audiences and action plans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators import quantiles
from cohortloom.operators.joins import join_lookup, listed
from cohortloom.operators.rfms import cohort, filter_known_customers
from cohortloom.runtime import materialize
from cohortloom.sources.schemas import FEATURES, NOISE, CUSTOMER_KEY

UNASSIGNED = "Unassigned"

# A segment is assigned the first persona whose condition holds. ``<feature>_median`` is the
# segment's median, and ``everyone.<feature>.p<n>`` the n-th percentile of all segmented customers.
PERSONAS = {
    "Premium Loyalists": (
        "frequency_median > everyone.frequency.p75 AND monetary_median > everyone.monetary.p75"
        " AND review_score_median >= 4"
    ),
    "High-Value Buyers": (
        "frequency_median <= everyone.frequency.p50 AND monetary_median > everyone.monetary.p90"
    ),
    "At-Risk Customers": "recency_median > everyone.recency.p90",
    "Bargain Hunters": (
        "frequency_median > everyone.frequency.p25 AND monetary_median < everyone.monetary.p50"
    ),
    "Early-Churners": "frequency_median <= everyone.frequency.p25",
}
PERCENTILES = (25, 50, 75, 90)

# Default marketing action for each persona, used unless custom actions are supplied.
ACTIONS = {
    "Premium Loyalists": "Keep them with early access, priority service and referral rewards.",
    "High-Value Buyers": "Earn a second order with a personal follow-up and matching accessories.",
    "At-Risk Customers": "Win them back with a reminder of what is new and an offer that expires.",
    "Bargain Hunters": "Grow their baskets with bundles and a threshold for free shipping.",
    "Early-Churners": "Ask how the first order went, and send a voucher for the next one.",
    UNASSIGNED: "Keep them on the general newsletter, and invite a review to learn more.",
}


def profile_groups(customers: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's size, share of all customers, and feature means and exact medians."""
    key = [group_col, "feature"]
    counts = quantiles.compute_cumulative_counts(
        quantiles.unpivot_features(customers, FEATURES, [group_col]), key
    )
    total_customers = (
        counts.filter(F.col("feature") == FEATURES[0]).agg(F.sum("nb_rows")).scalar()
    )
    feature_stats = [
        F.expr(f"max({stat}) FILTER (WHERE feature = '{feature}') AS {feature}_{stat}")
        for feature in FEATURES
        for stat in ("mean", "median")
    ]
    profiles = (
        counts.groupBy(*key)
        .agg(
            F.sum("nb_rows").alias("nb_customers"),
            quantiles.mean().alias("mean"),
            quantiles.percentile(50).alias("median"),
        )
        .groupBy(group_col, "nb_customers")
        .agg(*feature_stats)
    )
    share = (F.col("nb_customers") / total_customers).alias("share")
    return profiles.select(group_col, "nb_customers", share, *profiles.columns[2:])


def assign_personas(labelled: DataFrame) -> DataFrame:
    """Profile each cluster and assign its ``persona``. Noise stays unassigned."""
    percentiles = F.struct(
        *(quantiles.percentile(p).alias(f"p{p}") for p in PERCENTILES)
    )
    overall_percentiles = (
        quantiles.compute_cumulative_counts(
            quantiles.unpivot_features(labelled, FEATURES), ["feature"]
        )
        .groupBy("feature")
        .agg(percentiles.alias("marks"))
        .agg(F.map_from_entries(F.collect_list(F.struct("feature", "marks"))))
        .scalar()
    )
    persona = F.when(F.col("cluster") == NOISE, UNASSIGNED)
    for name, condition in PERSONAS.items():
        persona = persona.when(F.expr(condition), name)
    return (
        profile_groups(labelled, "cluster")
        .withColumn("everyone", overall_percentiles)
        .withColumn("persona", persona.otherwise(UNASSIGNED))
        .drop("everyone")
    )


def audiences(
    rfms: DataFrame, split_date: str, labels: DataFrame, personas: DataFrame
) -> DataFrame:
    """Return the cohort, cluster, persona and location of every known customer, labelled or not."""
    persona_lookup = personas.select("cluster", "persona")
    customer_personas = join_lookup(
        labels.select(CUSTOMER_KEY, "cluster"),
        persona_lookup,
        ["cluster"],
        CUSTOMER_KEY,
        "left",
    )
    return (
        filter_known_customers(rfms)
        .join(customer_personas, CUSTOMER_KEY, "left")
        .select(
            CUSTOMER_KEY,
            cohort(split_date).alias("cohort"),
            "cluster",
            F.coalesce("persona", F.lit(UNASSIGNED)).alias("persona"),
            "customer_city",
            "customer_state",
        )
    )


def action_plan(
    audience_df: DataFrame, rfms: DataFrame, actions: Mapping[str, str]
) -> DataFrame:
    """Return each persona's ``action`` and segment, customer and spend totals, even if empty."""
    names = [*PERSONAS, UNASSIGNED]
    if missing := [name for name in names if not (actions.get(name) or "").strip()]:
        raise ValueError(f"There is no action for {', '.join(missing)}")
    persona_totals = (
        audience_df.join(rfms.select(CUSTOMER_KEY, "monetary"), CUSTOMER_KEY)
        .groupBy("persona", "cluster")
        .agg(
            F.expr("count(*) AS nb"),
            F.expr("sum(monetary::DECIMAL(28, 2)) AS monetary"),
        )
        .groupBy("persona")
        .agg(
            F.count_if(F.col("cluster") != NOISE).alias("nb_segments"),
            F.sum("nb").alias("nb_customers"),
            F.sum("monetary").alias("monetary"),
        )
    )
    all_personas = listed(audience_df.sparkSession, "persona", names)
    plan = materialize(all_personas.join(persona_totals, "persona", "left").fillna(0))

    def share_of_total(name: str) -> Column:
        return F.try_divide(F.col(name).cast("double"), plan.agg(F.sum(name)).scalar())

    action_map = F.map_from_arrays(
        F.lit(names), F.lit([actions[name] for name in names])
    )
    return plan.select(
        "persona",
        "nb_segments",
        "nb_customers",
        share_of_total("nb_customers").alias("customers_share"),
        F.col("monetary").cast("double"),
        share_of_total("monetary").alias("monetary_share"),
        action_map[F.col("persona")].alias("action"),
    )
