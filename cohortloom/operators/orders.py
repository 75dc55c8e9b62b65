"""Items, payments and reviews reduced to one row per order, and views of those rows.

The three tables are reduced before anything is joined: joining first would multiply an order's
money by its number of reviews. Amounts stay decimal here.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.amounts import item_amount, order_score_tenths, paid_amount
from cohortloom.functions.dates import elapsed_days
from cohortloom.operators.joins import salted_join
from cohortloom.operators.ordering import SortOrder, with_rank
from cohortloom.runtime import materialize
from cohortloom.sources.schemas import CUSTOMER_KEY, LOCATION_COLUMNS, PURCHASED_AT
from cohortloom.sources.tables import Shop

LOCATION_LEVELS = dict(zip(("zip", "city", "state"), LOCATION_COLUMNS))


def compute_item_totals(items: DataFrame, *more: Column) -> DataFrame:
    """Per order: the highest item number, the amount due and any ``more`` aggregates."""
    return items.groupBy("order_id").agg(
        F.max("order_item_id").alias("number_of_items"),
        *more,
        F.sum(item_amount()).alias("total_amount"),
    )


def compute_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: the amount paid and the number of payment rows."""
    return payments.groupBy("order_id").agg(
        F.sum(paid_amount()).alias("payment_amount"), F.count("*").alias("nb_payments")
    )


def compute_review_scores(reviews: DataFrame, *more: Column) -> DataFrame:
    """Per order: the mean score to one decimal, the number of rows and any ``more`` aggregates."""
    tenths = order_score_tenths(F.sum("review_score"), F.count("review_score"))
    return reviews.groupBy("order_id").agg(
        (tenths / 10).alias("review_score"), F.count("*").alias("nb_reviews"), *more
    )


def build_item_entries(items: DataFrame) -> DataFrame:
    """What each item row adds to its order's ledger."""
    return items.select(
        "order_id", F.lit(1).alias("nb_items"), item_amount().alias("items_amount")
    )


def build_payment_entries(payments: DataFrame) -> DataFrame:
    """What each payment row adds to its order's ledger."""
    return payments.select(
        "order_id", F.lit(1).alias("nb_payments"), paid_amount().alias("payment_amount")
    )


def build_review_entries(reviews: DataFrame) -> DataFrame:
    """What each review row adds to its order's ledger."""
    return reviews.selectExpr(
        "order_id",
        "1 AS nb_reviews",
        "review_score AS score_sum",
        "int(review_score IS NOT NULL) AS nb_scores",
    )


def sum_entries_by_key(*entries: DataFrame, key: str = "order_id") -> DataFrame:
    """Sum the entries of several tables per key; a table without the key leaves nulls.

    One partially aggregated shuffle does the work of an aggregation per table and the full outer
    joins between them, however many rows one key has. It works on streams as well.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), entries)
    return stacked.groupBy(key).agg(
        *(F.sum(c).alias(c) for c in stacked.columns if c != key)
    )


def order_monetary_value() -> Column:
    """What an order is worth: its payments, even if they are 0, or else its items."""
    return F.coalesce("payment_amount", "items_amount")


def compute_order_values(
    items: DataFrame, payments: DataFrame, reviews: DataFrame | None = None
) -> DataFrame:
    """Per order id: ``monetary`` and ``score_tenths``, which is null without reviews."""
    entries = [build_item_entries(items), build_payment_entries(payments)]
    score = F.lit(None).cast("long")
    if reviews is not None:
        entries.append(build_review_entries(reviews))
        score = order_score_tenths(F.col("score_sum"), F.col("nb_scores"))
    return sum_entries_by_key(*entries).select(
        "order_id",
        order_monetary_value().alias("monetary"),
        score.alias("score_tenths"),
    )


def latest_purchase_timestamp(frame: DataFrame) -> Column:
    """The moment that recency counts back from, as a scalar subquery."""
    return frame.agg(F.max(PURCHASED_AT)).scalar()


def with_customers(rows: DataFrame, shop: Shop, how: str = "left") -> DataFrame:
    """Attach the person and address to rows that each stem from one of the shop's orders."""
    return salted_join(
        rows,
        shop.customers,
        ["customer_id"],
        identity="order_id",
        how=how,
        keys_from=shop.orders,
    )


def order_facts(shop: Shop) -> DataFrame:
    """One wide row per order: buyer, place, age in days, money and review score."""
    values = compute_order_values(shop.items, shop.payments, shop.reviews)
    return with_customers(shop.orders.join(values, "order_id", "left"), shop).select(
        "order_id",
        CUSTOMER_KEY,
        PURCHASED_AT,
        elapsed_days(F.col(PURCHASED_AT), latest_purchase_timestamp(shop.orders)).alias(
            "recency"
        ),
        F.col("monetary").cast("double"),
        (F.col("score_tenths") / 10).alias("review_score"),
        *LOCATION_COLUMNS,
    )


def query_order_facts(shop: Shop, statement: str) -> DataFrame:
    """Run an analyst's SQL with the joined orders available as the view ``order_facts``."""
    order_facts(shop).createOrReplaceTempView("order_facts")
    return shop.orders.sparkSession.sql(statement)


def build_basket_features(items: DataFrame) -> DataFrame:
    """Per order: items, distinct products, amount due and spend per item."""
    baskets = compute_item_totals(
        items, F.count_distinct("product_id").alias("nb_products")
    )
    spend = F.try_divide(F.col("total_amount").cast("double"), "number_of_items")
    return baskets.withColumn("spend_per_item", spend)


def look_up_orders(items: DataFrame, order_ids: Sequence[str]) -> DataFrame:
    """The item totals of a short list of orders. The list is pushed into the scan."""
    return compute_item_totals(items.filter(F.col("order_id").isin(list(order_ids))))


def amount_desc_order() -> SortOrder:
    """The order of item totals from the dearest down, without ties."""
    return [F.desc("total_amount"), F.desc("number_of_items"), "order_id"]


def rank_orders(totals: DataFrame) -> DataFrame:
    """Add each order's place among all orders by amount and by number of items."""
    by_amount = with_rank(totals, amount_desc_order(), "rank_by_amount")
    return with_rank(
        by_amount, [F.desc("number_of_items"), "order_id"], "rank_by_items"
    )


def get_payment_sequences(payments: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """The numbered payment rows of the orders whose number of rows is one of ``lengths``."""
    # As a stored table, the selection is broadcast if small and skew-joined if not.
    chosen = materialize(
        compute_payment_totals(payments).filter(
            F.col("nb_payments").isin(list(lengths))
        )
    )
    sequence = Window.partitionBy("order_id").orderBy("payment_sequential")
    return payments.join(chosen, "order_id").select(
        "order_id",
        F.row_number().over(sequence).cast("long").alias("row_no"),
        "payment_sequential",
        "payment_type",
        "payment_value",
        "nb_payments",
        "payment_amount",
    )


def count_orders_by_location(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and distinct persons per zip prefix, city and state."""
    per_record = orders.groupBy("customer_id").agg(F.count("*").alias("nb_orders"))
    levels = [F.col(column).alias(level) for level, column in LOCATION_LEVELS.items()]
    return (
        per_record.join(customers, "customer_id")
        .unpivot([CUSTOMER_KEY, "nb_orders"], levels, "place_level", "place")
        .groupBy("place_level", "place")
        .agg(
            F.sum("nb_orders").alias("nb_orders"),
            F.count_distinct(CUSTOMER_KEY).alias("nb_customers"),
        )
    )
