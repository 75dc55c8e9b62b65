"""Recency, frequency, monetary and satisfaction (RFMS) features, with one row per customer.

The batch, incremental and streaming jobs share three aggregation stages:

* *purchases*: additive measures with their customer and address;
* *purchase counts*: those measures summed by customer, address field and value;
* *customers*: one row per customer, with the most frequent value of each address field.

Each stage uses partial aggregation with a fixed-size buffer, so a skewed key (such as a guest
account with a third of all orders and a million addresses) does not overload any single task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.amounts import order_score_tenths, person_score
from cohortloom.functions.dates import elapsed_days, month_start
from cohortloom.operators.orders import (
    build_item_entries,
    latest_purchase_timestamp,
    sum_entries_by_key,
    order_monetary_value,
    compute_order_values,
    build_payment_entries,
    with_customers,
)
from cohortloom.runtime import materialize_with_metrics
from cohortloom.sources.schemas import (
    FEATURES,
    CUSTOMER_KEY,
    LOCATION_COLUMNS,
    PURCHASED_AT,
    require_columns,
)
from cohortloom.sources.tables import Shop

log = logging.getLogger(__name__)

RFMS_COLUMNS = (CUSTOMER_KEY, *FEATURES, PURCHASED_AT, *LOCATION_COLUMNS)
PURCHASE_COUNTS_KEY = (CUSTOMER_KEY, "field", "place")
BASELINE, CURRENT = "baseline", "current"

_SUM_COLUMNS = ("nb_orders", "monetary", "score_tenths", "nb_scored")


def _aggregate_measures(df: DataFrame, *group_cols: str) -> DataFrame:
    sum_exprs = [f"sum({name}) AS {name}" for name in _SUM_COLUMNS]
    return df.groupBy(*group_cols).agg(
        *map(F.expr, [*sum_exprs, f"max({PURCHASED_AT}) AS {PURCHASED_AT}"])
    )


def _scale_by_copies(df: DataFrame) -> DataFrame:
    scaled_cols = {
        name: F.expr(f"{name} * coalesce(copies, 1)") for name in _SUM_COLUMNS
    }
    return df.withColumns(scaled_cols).drop("copies") if "copies" in df.columns else df


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def aggregate_purchases(
    orders: DataFrame,
    order_values: DataFrame,
    customers: DataFrame,
    unique_keys: bool = True,
) -> DataFrame:
    """Aggregate orders by ``customer_id`` and join the unique customer key and address.

    ``order_values`` is the output of ``compute_order_values``. If orders or customers may contain
    duplicates, pass ``unique_keys=False``: rows are deduplicated before the join and weighted by
    their duplicate count, so every duplicate still contributes.
    """
    orders = orders.select("order_id", "customer_id", PURCHASED_AT)
    if not unique_keys:
        orders = _deduplicate_with_counts(orders)
        customers = _deduplicate_with_counts(customers)
    enriched_orders = orders.join(order_values, "order_id", "left").selectExpr(
        "*", "1 AS nb_orders", "int(score_tenths IS NOT NULL) AS nb_scored"
    )
    customer_totals = _aggregate_measures(
        _scale_by_copies(enriched_orders), "customer_id"
    )
    return _scale_by_copies(customer_totals.join(customers, "customer_id", "left"))


def count_purchases(purchases: DataFrame) -> DataFrame:
    """Count purchases by customer, address field and value. Field 0 holds the other measures."""
    measure_exprs = [
        f"if(field = 0, {name}, NULL) AS {name}"
        for name in (*_SUM_COLUMNS[1:], PURCHASED_AT)
    ]
    exploded_df = purchases.selectExpr(
        "*", f"posexplode(array({', '.join(LOCATION_COLUMNS)})) AS (field, place)"
    )
    return _aggregate_measures(
        exploded_df.selectExpr(*PURCHASE_COUNTS_KEY, "nb_orders", *measure_exprs),
        *PURCHASE_COUNTS_KEY,
    )


def merge_purchase_counts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two sets of purchase counts and re-aggregate them."""
    return _aggregate_measures(left_df.unionByName(right_df), *PURCHASE_COUNTS_KEY)


def persons(purchase_counts: DataFrame) -> DataFrame:
    """Compute all RFMS columns except recency for each customer.

    Orders without a customer are grouped into one row with frequency 0. The most frequent zip,
    city and state are selected independently, with ties broken by the lowest value.
    """
    location_modes = [
        F.expr(
            f"min(struct(-nb_orders, place)) FILTER (WHERE field = {field_idx} AND place IS NOT NULL)"
        )["place"].alias(name)
        for field_idx, name in enumerate(LOCATION_COLUMNS)
    ]
    return purchase_counts.groupBy(CUSTOMER_KEY).agg(
        F.expr(
            f"sum(if(field = 0 AND {CUSTOMER_KEY} IS NOT NULL, nb_orders, 0)) AS frequency"
        ),
        F.sum("monetary").cast("double").alias("monetary"),
        person_score(F.sum("score_tenths"), F.sum("nb_scored")).alias("review_score"),
        F.max(PURCHASED_AT).alias(PURCHASED_AT),
        *location_modes,
    )


def with_recency(customers: DataFrame, reference_ts: Column) -> DataFrame:
    """Add recency, the days from the last purchase to ``reference_ts``, to ``persons`` output."""
    extra_cols = [name for name in customers.columns if name not in RFMS_COLUMNS]
    recency = elapsed_days(F.col(PURCHASED_AT), reference_ts)
    return customers.withColumn("recency", recency).select(*RFMS_COLUMNS, *extra_cols)


def _feature_columns(reference_ts: Column) -> list[Column]:
    """Return the four RFMS feature expressions over a customer's aggregated purchases."""
    return [
        elapsed_days(F.col(PURCHASED_AT), reference_ts).alias("recency"),
        F.expr(f"if({CUSTOMER_KEY} IS NULL, 0, nb_orders) AS frequency"),
        F.col("monetary").cast("double"),
        person_score(F.col("score_tenths"), F.col("nb_scored")).alias("review_score"),
    ]


def build_rfms(shop: Shop, unique_keys: bool = True) -> DataFrame:
    """Build the RFMS table. All order statuses count, since canceled orders still show intent."""
    order_values = compute_order_values(shop.items, shop.payments, shop.reviews)
    purchases = aggregate_purchases(
        shop.orders, order_values, shop.customers, unique_keys
    )
    return with_recency(
        persons(count_purchases(purchases)), latest_purchase_timestamp(shop.orders)
    )


def build_features(shop: Shop) -> DataFrame:
    """Build the RFMS table without addresses, which avoids shuffling three rows per customer."""
    order_values = compute_order_values(shop.items, shop.payments, shop.reviews)
    totals = _aggregate_measures(
        aggregate_purchases(shop.orders, order_values, shop.customers), CUSTOMER_KEY
    )
    return totals.select(
        CUSTOMER_KEY,
        *_feature_columns(latest_purchase_timestamp(shop.orders)),
        PURCHASED_AT,
    )


def build_rfm(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the RFM table for a shop without reviews. Orders without a customer are dropped."""
    purchases = filter_known_customers(
        aggregate_purchases(orders, compute_order_values(items, payments), customers)
    )
    return with_recency(
        persons(count_purchases(purchases)), latest_purchase_timestamp(orders)
    ).drop("review_score")


def filter_known_customers(df: DataFrame) -> DataFrame:
    """Return rows with a non-null customer key."""
    return df.filter(F.col(CUSTOMER_KEY).isNotNull())


def filter_complete_customers(rfms: DataFrame) -> DataFrame:
    """Return customers with a non-null key and all four features."""
    return rfms.filter(
        f"{CUSTOMER_KEY} IS NOT NULL AND monetary IS NOT NULL AND review_score IS NOT NULL"
    )


def review_group() -> Column:
    """Label customers 'active' if they have a review score and 'silent' otherwise."""
    return F.when(F.col("review_score").isNull(), "silent").otherwise("active")


def split_by_review_status(rfms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split customers into those with a review score and those without."""
    has_score = F.col("review_score").isNotNull()
    return rfms.filter(has_score), rfms.filter(~has_score)


def cohort(split_date: str) -> Column:
    """Return each customer's cohort label for a model fitted at the start of ``split_date``.

    'baseline' and 'current' are assigned by last purchase, so a customer with purchases both
    before and after the cutoff is current. 'silent' and 'incomplete' customers cannot be modelled.
    """
    return (
        F.when(F.col("review_score").isNull(), "silent")
        .when(F.col(CUSTOMER_KEY).isNull() | F.col("monetary").isNull(), "incomplete")
        .when(F.col(PURCHASED_AT) <= month_start(split_date), BASELINE)
        .otherwise(CURRENT)
    )


def split_cohorts(rfms: DataFrame, split_date: str) -> tuple[DataFrame, DataFrame]:
    """Return the baseline and current cohorts, and warn if any reviewers fall in neither."""
    required_cols = (CUSTOMER_KEY, *FEATURES, PURCHASED_AT)
    require_columns(rfms, required_cols, "The RFMS table")
    customers, metrics = materialize_with_metrics(
        rfms.select(
            CUSTOMER_KEY, cohort(split_date).alias("cohort"), *required_cols[1:]
        ),
        left_out=F.count_if(F.col("cohort") == "incomplete"),
    )
    if metrics["left_out"]:
        log.warning(
            "Reviewing customers left out for a null id or monetary: %(left_out)d",
            metrics,
        )
    return customers.filter(F.col("cohort") == BASELINE), customers.filter(
        F.col("cohort") == CURRENT
    )


def build_snapshots(shop: Shop, split_dates: Sequence[str]) -> DataFrame:
    """Build point-in-time snapshots of the features and last purchase at each given month start.

    Orders count from their purchase time and reviews from their answer time, which prevents data
    leakage. The tables are joined once. Each order then emits a row only for the cutoffs at which
    its contribution changes, and customers are exploded to all cutoffs only after the last shuffle.
    """
    split_dates = sorted(set(split_dates))
    cutoffs = [month_start(month) for month in split_dates]
    answered_at = F.col("review_answer_timestamp")
    purchased_at = F.col(PURCHASED_AT)
    as_of_scores = [
        F.when(answered_at <= cutoff, F.col("review_score")) for cutoff in cutoffs
    ]
    order_scores = shop.reviews.groupBy("order_id").agg(
        F.array(
            *(order_score_tenths(F.sum(s), F.count(s)) for s in as_of_scores)
        ).alias("scores")
    )
    latest_purchase_by_cutoff = shop.orders.agg(
        F.array(
            *(F.max(F.when(purchased_at <= cutoff, purchased_at)) for cutoff in cutoffs)
        )
    ).scalar()
    first_cutoff_idx = sum((purchased_at > cutoff).cast("int") for cutoff in cutoffs)
    enriched_orders = (
        shop.orders.filter(purchased_at <= cutoffs[-1])
        .join(
            sum_entries_by_key(
                build_item_entries(shop.items), build_payment_entries(shop.payments)
            ),
            "order_id",
            "left",
        )
        .join(order_scores, "order_id", "left")
    )
    deltas = (
        with_customers(enriched_orders, shop, "inner")
        .withColumns({"entered": first_cutoff_idx, "monetary": order_monetary_value()})
        .selectExpr(
            "*", f"posexplode(sequence(entered, {len(cutoffs) - 1})) AS (age, cutoff)"
        )
        .selectExpr(
            "*", "scores[cutoff] AS new", "if(age = 0, NULL, scores[cutoff - 1]) AS old"
        )
        .filter("age = 0 OR new IS DISTINCT FROM old")
        .selectExpr(
            CUSTOMER_KEY,
            "cutoff",
            PURCHASED_AT,
            "int(age = 0) AS nb_orders",
            "if(age = 0, monetary, NULL) AS monetary",
            "zeroifnull(new) - zeroifnull(old) AS score_tenths",
            "int(new IS NOT NULL) - int(old IS NOT NULL) AS nb_scored",
        )
    )
    # Each window partition has at most one row per cutoff, regardless of the number of orders.
    customer_window = Window.partitionBy(CUSTOMER_KEY).orderBy("cutoff")
    valid_until = F.lead("cutoff", default=len(cutoffs)).over(customer_window) - 1
    return (
        _aggregate_measures(deltas, CUSTOMER_KEY, "cutoff")
        .withColumns({name: F.sum(name).over(customer_window) for name in _SUM_COLUMNS})
        .withColumns(
            {
                PURCHASED_AT: F.max(PURCHASED_AT).over(customer_window),
                "until": valid_until,
            }
        )
        .withColumn("cutoff", F.explode(F.sequence("cutoff", "until")))
        .select(
            F.lit(split_dates)[F.col("cutoff")].alias("split_date"),
            CUSTOMER_KEY,
            *_feature_columns(F.get(latest_purchase_by_cutoff, "cutoff")),
            PURCHASED_AT,
        )
    )
