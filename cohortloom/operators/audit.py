"""Cross-table data quality checks: coverage, referential integrity and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.amounts import totals_match, round_to_units
from cohortloom.operators.orders import (
    build_item_entries,
    sum_entries_by_key,
    build_payment_entries,
    build_review_entries,
    with_customers,
)
from cohortloom.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    CUSTOMER_KEY,
    REVIEWS,
)
from cohortloom.sources.tables import Shop


def count_rows_by_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per ``key`` in each table. The count is null where a table lacks the key."""
    return sum_entries_by_key(
        *(df.select(key, F.lit(1).alias(name)) for name, df in tables.items()), key=key
    )


def with_exists_flag(orders: DataFrame, other: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the order exists in ``other``."""
    existing_ids = other.select("order_id").distinct().withColumn(flag_col, F.lit(True))
    return orders.join(existing_ids, "order_id", "left").fillna({flag_col: False})


def find_unmatched_orders(orders: DataFrame, other: DataFrame) -> DataFrame:
    """Return orders with no matching row in ``other``."""
    return orders.join(other.select("order_id").distinct(), "order_id", "left_anti")


def count_missing_items_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count orders per status: in total, with items and without items."""
    return (
        with_exists_flag(orders, items, "has_items")
        .groupBy("order_status")
        .agg(
            F.count("*").alias("nb_order_in_order_table"),
            F.count_if("has_items").alias("nb_in_table_item"),
            F.count_if(~F.col("has_items")).alias("nb_not_in_table_item"),
        )
    )


def find_unpaid_order_ids(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return order IDs missing from payments, with one row per source table containing the ID."""
    return (
        count_rows_by_key(
            {ORDERS: orders, ITEMS: items, PAYMENTS: payments}, "order_id"
        )
        .filter(F.col(PAYMENTS).isNull())
        .unpivot("order_id", [ORDERS, ITEMS], "source_table", "nb_rows")
        .filter("nb_rows IS NOT NULL")
        .select("source_table", "order_id")
    )


def _find_unmatched_keys(
    shop: Shop, key: str, references: Mapping[str, str]
) -> DataFrame:
    """Return each table's ``key`` values that are missing from the table it references."""
    table_names = {*references, *references.values()}
    counts = count_rows_by_key(
        {n: t for n, t in shop.by_name().items() if n in table_names}, key
    )
    orphan_counts = [
        F.when(F.col(ref).isNull(), F.col(n)).alias(n) for n, ref in references.items()
    ]
    return (
        counts.unpivot(key, orphan_counts, "table_name", "nb_rows")
        .filter("nb_rows IS NOT NULL")
        .select("table_name", F.col(key).alias("orphan_id"), "nb_rows")
    )


def find_orphan_keys(shop: Shop) -> DataFrame:
    """Return the keys that the RFMS joins would drop or leave unmatched, with their row counts."""
    by_order = _find_unmatched_keys(
        shop, "order_id", {ITEMS: ORDERS, PAYMENTS: ORDERS, REVIEWS: ORDERS}
    )
    by_customer = _find_unmatched_keys(
        shop, "customer_id", {ORDERS: CUSTOMERS, CUSTOMERS: ORDERS}
    )
    return by_order.unionByName(by_customer)


def find_zero_payment_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders whose payments sum to zero, with payment count, item flag and status."""
    return (
        compute_order_totals(items, payments)
        .filter("payment_amount = 0")
        .join(orders, "order_id", "left")
        .selectExpr(
            "order_id",
            "nb_payments",
            "nb_items IS NOT NULL AS has_items",
            "order_status",
        )
    )


def find_orders_missing_milestones(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders that were never approved, never shipped or never paid."""
    return (
        with_exists_flag(orders, payments, "paid")
        .selectExpr(
            "order_id",
            "order_status",
            "order_approved_at IS NULL AS never_approved",
            "order_delivered_carrier_date IS NULL AS never_shipped",
            "NOT paid AS unpaid",
        )
        .filter("never_approved OR never_shipped OR unpaid")
    )


def compute_order_totals(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute item and payment totals for each order in either table; a missing side is null."""
    return sum_entries_by_key(
        build_item_entries(items), build_payment_entries(payments)
    )


def reconcile_order_totals(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return both totals per order and whether they match in whole units or one is missing."""
    match_status = (
        F.when(F.col("payment_amount").isNull(), "items_only")
        .when(F.col("items_amount").isNull(), "payments_only")
        .when(totals_match(), "agree")
        .otherwise("disagree")
    )
    return compute_order_totals(items, payments).select(
        "order_id", "items_amount", "payment_amount", match_status.alias("verdict")
    )


def get_paired_totals(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return item and payment totals for orders that have both."""
    totals = compute_order_totals(items, payments)
    return totals.select("order_id", "items_amount", "payment_amount").dropna()


def find_mismatched_totals(totals: DataFrame) -> DataFrame:
    """Filter ``get_paired_totals`` output to mismatches and add the payment minus item total."""
    return totals.filter(~totals_match()).withColumn(
        "difference", F.col("payment_amount") - F.col("items_amount")
    )


def summarize_reconciliation(totals: DataFrame) -> DataFrame:
    """Aggregate ``get_paired_totals`` output into match counts and exact and rounded totals."""

    def sum_or_zero(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0))

    return totals.agg(
        F.count("*").alias("nb_common"),
        F.count_if(totals_match()).alias("nb_agree"),
        F.count_if(~totals_match()).alias("nb_disagree"),
        sum_or_zero(F.col("items_amount")).alias("items_total"),
        sum_or_zero(F.col("payment_amount")).alias("payment_total"),
        sum_or_zero(round_to_units("items_amount")).alias("items_rounded_total"),
        sum_or_zero(round_to_units("payment_amount")).alias("payment_rounded_total"),
    )


def check_orders(shop: Shop) -> DataFrame:
    """Return one row per order ID found in any table, with one column per check.

    A check is true where the order fails it, false where it passes, and null where the check
    does not apply to the order.
    """
    totals = sum_entries_by_key(
        build_item_entries(shop.items),
        build_payment_entries(shop.payments),
        build_review_entries(shop.reviews),
    )

    def is_missing(column: str, if_present: str = "listed") -> Column:
        return F.when(F.col(if_present).isNotNull(), F.col(column).isNull())

    return (
        with_customers(shop.orders.withColumn("listed", F.lit(True)), shop)
        .join(totals, "order_id", "full")
        .select(
            "order_id",
            is_missing(CUSTOMER_KEY).alias("no_customer"),
            is_missing("nb_items").alias("no_items"),
            is_missing("nb_payments").alias("no_payment"),
            is_missing("nb_reviews").alias("no_review"),
            is_missing("order_approved_at").alias("never_approved"),
            is_missing("order_delivered_carrier_date").alias("never_shipped"),
            is_missing("nb_payments", if_present="nb_items").alias("items_unpaid"),
            (F.col("payment_amount") == 0).alias("paid_zero"),
            (F.col("nb_payments") > 1).alias("split_payment"),
            (F.col("nb_reviews") > 1).alias("several_reviews"),
            (~totals_match()).alias("totals_disagree"),
        )
    )


def summarize_checks(check_results: DataFrame) -> DataFrame:
    """Count evaluated and failing orders for each check in the ``check_orders`` output."""
    struct_exprs = [
        f"struct('{name}' AS check_name, count({name}) AS nb_checked,"
        f" count_if({name}) AS nb_flagged)"
        for name in check_results.columns[1:]
    ]
    return check_results.selectExpr(f"inline(array({', '.join(struct_exprs)}))")


def flagged_orders(check_results: DataFrame) -> DataFrame:
    """Unpivot the ``check_orders`` output into one row per order and failed check."""
    failures = check_results.unpivot("order_id", None, "check_name", "flagged").filter(
        "flagged"
    )
    return failures.select("check_name", "order_id")
