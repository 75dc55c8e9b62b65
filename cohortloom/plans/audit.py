"""Data quality queries that check consistency across the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.amounts import cast_decimals_to_double
from cohortloom.jobs.audit import run_audit
from cohortloom.operators import audit
from cohortloom.plans.orders import EXACT_ITEM_TOTALS_SQL, EXACT_PAYMENT_TOTALS_SQL
from cohortloom.runtime import make_unique_path
from cohortloom.sources.schemas import ITEMS, ORDERS, PAYMENTS
from cohortloom.sources.tables import read_shop, read_tables


def _read_paired_totals(spark: SparkSession, folder: str) -> DataFrame:
    return audit.get_paired_totals(*read_tables(spark, folder, ITEMS, PAYMENTS))


def missing_items_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders with and without items for each order status."""
    return audit.count_missing_items_by_status(
        *read_tables(spark, folder, ORDERS, ITEMS)
    )


MISSING_ITEMS_BY_STATUS_SQL = """
SELECT order_status, count(*) AS nb_order_in_order_table,
       count(*) FILTER (has_items) AS nb_in_table_item,
       count(*) FILTER (NOT has_items) AS nb_not_in_table_item
FROM (SELECT *, order_id IN (SELECT order_id FROM order_items) AS has_items FROM shop_orders)
GROUP BY order_status
"""


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID and status of orders that have no items."""
    unmatched_orders = audit.find_unmatched_orders(
        *read_tables(spark, folder, ORDERS, ITEMS)
    )
    return unmatched_orders.select("order_id", "order_status")


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, order_status FROM shop_orders ANTI JOIN order_items USING (order_id)
"""


def orders_without_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return order IDs that appear in orders or items but not in payments."""
    return audit.find_unpaid_order_ids(
        *read_tables(spark, folder, ORDERS, ITEMS, PAYMENTS)
    )


ORDERS_WITHOUT_PAYMENTS_SQL = """
SELECT 'shop_orders' AS source_table, order_id
FROM shop_orders ANTI JOIN order_payments USING (order_id)
UNION
SELECT 'order_items', order_id FROM order_items ANTI JOIN order_payments USING (order_id)
"""


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return join keys that have no matching row in the referenced table."""
    return audit.find_orphan_keys(read_shop(spark, folder))


ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {join_key} AS orphan_id, count(*) AS nb_rows
    FROM {table} ANTI JOIN {referenced_table} USING ({join_key}) GROUP BY {join_key}
    """
    for table, referenced_table, join_key in [
        ("order_items", "shop_orders", "order_id"),
        ("order_payments", "shop_orders", "order_id"),
        ("order_reviews", "shop_orders", "order_id"),
        ("shop_orders", "shop_customers", "customer_id"),
        ("shop_customers", "shop_orders", "customer_id"),
    ]
)


def zero_payment_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose payments sum to zero, with their status and whether they have items."""
    return audit.find_zero_payment_orders(
        *read_tables(spark, folder, ORDERS, ITEMS, PAYMENTS)
    )


ZERO_PAYMENT_ORDERS_SQL = f"""
SELECT order_id, nb_payments, order_id IN (SELECT order_id FROM order_items) AS has_items,
       order_status
FROM ({EXACT_PAYMENT_TOTALS_SQL}) LEFT JOIN shop_orders USING (order_id) WHERE paid = 0
"""


def orders_missing_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that were never approved, never shipped or never paid."""
    return audit.find_orders_missing_milestones(
        *read_tables(spark, folder, ORDERS, PAYMENTS)
    )


ORDERS_MISSING_MILESTONES_SQL = """
SELECT * FROM (
    SELECT order_id, order_status, order_approved_at IS NULL AS never_approved,
           order_delivered_carrier_date IS NULL AS never_shipped,
           order_id NOT IN (SELECT order_id FROM order_payments) AS unpaid
    FROM shop_orders
) WHERE never_approved OR never_shipped OR unpaid
"""


def common_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item and payment totals for each order that has both."""
    return cast_decimals_to_double(_read_paired_totals(spark, folder))


EXACT_PAIRED_TOTALS_SQL = f"""
SELECT order_id, due, paid,
       round_even(due::DOUBLE, 0) AS due_units, round_even(paid::DOUBLE, 0) AS paid_units
FROM ({EXACT_ITEM_TOTALS_SQL}) JOIN ({EXACT_PAYMENT_TOTALS_SQL}) USING (order_id)
"""
COMMON_ORDERS_SQL = f"""
SELECT order_id, due::DOUBLE AS items_amount, paid::DOUBLE AS payment_amount
FROM ({EXACT_PAIRED_TOTALS_SQL})
"""


def reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders whose item and payment totals match in whole units, and report grand totals."""
    return cast_decimals_to_double(
        audit.summarize_reconciliation(_read_paired_totals(spark, folder))
    )


RECONCILE_SUMMARY_SQL = f"""
SELECT count(*) AS nb_common,
       count(*) FILTER (due_units = paid_units) AS nb_agree,
       count(*) FILTER (due_units <> paid_units) AS nb_disagree,
       coalesce(sum(due), 0)::DOUBLE AS items_total,
       coalesce(sum(paid), 0)::DOUBLE AS payment_total,
       coalesce(sum(due_units), 0) AS items_rounded_total,
       coalesce(sum(paid_units), 0) AS payment_rounded_total
FROM ({EXACT_PAIRED_TOTALS_SQL})
"""


def reconcile_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose rounded item and payment totals differ."""
    return cast_decimals_to_double(
        audit.find_mismatched_totals(_read_paired_totals(spark, folder))
    )


RECONCILE_MISMATCHES_SQL = f"""
SELECT order_id, due::DOUBLE AS items_amount, paid::DOUBLE AS payment_amount,
       (paid - due)::DOUBLE AS difference
FROM ({EXACT_PAIRED_TOTALS_SQL}) WHERE due_units <> paid_units
"""


def source_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the source audit, write its report to a new directory and return the report."""
    return run_audit(spark, folder, make_unique_path(spark, "audit"))


SOURCE_AUDIT_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) AS nb_checked, count(*) FILTER (fails) AS nb_flagged
    FROM (SELECT {condition} AS fails FROM {source})
    """
    for name, source, condition in [
        (
            "no_customer",
            "shop_orders",
            "customer_id NOT IN (SELECT customer_id FROM shop_customers)",
        ),
        (
            "no_items",
            "shop_orders",
            "order_id NOT IN (SELECT order_id FROM order_items)",
        ),
        (
            "no_payment",
            "shop_orders",
            "order_id NOT IN (SELECT order_id FROM order_payments)",
        ),
        (
            "no_review",
            "shop_orders",
            "order_id NOT IN (SELECT order_id FROM order_reviews)",
        ),
        ("never_approved", "shop_orders", "order_approved_at IS NULL"),
        ("never_shipped", "shop_orders", "order_delivered_carrier_date IS NULL"),
        (
            "items_unpaid",
            f"({EXACT_ITEM_TOTALS_SQL})",
            "order_id NOT IN (SELECT order_id FROM order_payments)",
        ),
        ("paid_zero", f"({EXACT_PAYMENT_TOTALS_SQL})", "paid = 0"),
        ("split_payment", "order_payments GROUP BY order_id", "count(*) > 1"),
        ("several_reviews", "order_reviews GROUP BY order_id", "count(*) > 1"),
        ("totals_disagree", f"({EXACT_PAIRED_TOTALS_SQL})", "due_units <> paid_units"),
    ]
)
