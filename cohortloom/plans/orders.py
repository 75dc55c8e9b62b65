"""Order-level queries: totals, lookups and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.amounts import cast_decimals_to_double
from cohortloom.operators import orders
from cohortloom.operators.ordering import get_top_n_rows
from cohortloom.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS
from cohortloom.sources.tables import read_shop, read_table, read_tables

FIRST_ORDERS_SQL = """
SELECT order_id, customer_unique_id, order_purchase_timestamp, recency, monetary, review_score
FROM order_facts ORDER BY order_id LIMIT 10
"""


def order_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average review score of each reviewed order."""
    return orders.compute_review_scores(read_table(spark, folder, REVIEWS))


ORDER_REVIEW_SCORE_SQL = """
SELECT order_id, round_even(10 * sum(review_score) / count(review_score), 0) / 10 AS review_score,
       count(*) AS nb_reviews
FROM order_reviews GROUP BY order_id
"""


def order_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the item count and amount due per order, including freight."""
    return cast_decimals_to_double(
        orders.compute_item_totals(read_table(spark, folder, ITEMS))
    )


EXACT_ITEM_TOTALS_SQL = """
SELECT order_id, max(order_item_id) AS number_of_items,
       coalesce(sum(price + freight_value), 0) AS due
FROM order_items GROUP BY order_id
"""
ORDER_ITEM_TOTALS_SQL = f"""
SELECT order_id, number_of_items, due::DOUBLE AS total_amount FROM ({EXACT_ITEM_TOTALS_SQL})
"""


def order_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the amount paid per order across all payment methods."""
    return cast_decimals_to_double(
        orders.compute_payment_totals(read_table(spark, folder, PAYMENTS))
    )


EXACT_PAYMENT_TOTALS_SQL = """
SELECT order_id, coalesce(sum(payment_value), 0) AS paid, count(*) AS nb_payments
FROM order_payments GROUP BY order_id
"""
ORDER_PAYMENT_TOTALS_SQL = f"""
SELECT order_id, paid::DOUBLE AS payment_amount, nb_payments FROM ({EXACT_PAYMENT_TOTALS_SQL})
"""


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order with its customer, location, recency in days, amount and review score."""
    return orders.order_facts(read_shop(spark, folder))


EXACT_ORDER_FACTS_SQL = f"""
SELECT order_id, customer_unique_id, order_purchase_timestamp,
       date_sub('day', order_purchase_timestamp, max(order_purchase_timestamp) OVER ()) AS recency,
       coalesce(paid, due) AS monetary, review_score,
       customer_zip_code_prefix, customer_city, customer_state
FROM shop_orders
LEFT JOIN ({EXACT_PAYMENT_TOTALS_SQL}) USING (order_id)
LEFT JOIN ({EXACT_ITEM_TOTALS_SQL}) USING (order_id)
LEFT JOIN ({ORDER_REVIEW_SCORE_SQL}) USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
"""
ORDER_FACTS_SQL = (
    f"SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM ({EXACT_ORDER_FACTS_SQL})"
)


def preview_order_facts(
    spark: SparkSession, folder: str, statement: str = FIRST_ORDERS_SQL
) -> DataFrame:
    """Run SQL on the ``order_facts`` view. Defaults to a deterministic ten-row preview."""
    return orders.query_order_facts(read_shop(spark, folder), statement)


PREVIEW_ORDER_FACTS_SQL = f"WITH order_facts AS ({ORDER_FACTS_SQL}) {FIRST_ORDERS_SQL}"


def order_score_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by review score. Orders without a score are grouped under null."""
    orders_df, reviews_df = read_tables(spark, folder, ORDERS, REVIEWS)
    scored_df = orders_df.join(
        orders.compute_review_scores(reviews_df), "order_id", "left"
    )
    return scored_df.groupBy("review_score").agg(F.count("*").alias("nb_orders"))


ORDER_SCORE_COUNTS_SQL = f"""
SELECT review_score, count(*) AS nb_orders FROM ({ORDER_FACTS_SQL}) GROUP BY review_score
"""


def basket_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the item count, distinct product count and spend per item for each order."""
    return cast_decimals_to_double(
        orders.build_basket_features(read_table(spark, folder, ITEMS))
    )


BASKET_FEATURES_SQL = """
SELECT order_id, max(order_item_id) AS number_of_items, count(DISTINCT product_id) AS nb_products,
       coalesce(sum(price + freight_value), 0)::DOUBLE AS total_amount,
       total_amount / nullif(number_of_items, 0) AS spend_per_item
FROM order_items GROUP BY order_id
"""


def orders_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders and distinct customers per zip prefix, city and state."""
    return orders.count_orders_by_location(
        *read_tables(spark, folder, ORDERS, CUSTOMERS)
    )


ORDERS_BY_LOCATION_SQL = " UNION ALL ".join(f"""
    SELECT '{level}' AS place_level, {column} AS place, count(*) AS nb_orders,
           count(DISTINCT customer_unique_id) AS nb_customers
    FROM shop_orders JOIN shop_customers USING (customer_id) GROUP BY place
    """ for level, column in orders.LOCATION_LEVELS.items())


def orders_in_status(
    spark: SparkSession, folder: str, status: str = "processing"
) -> DataFrame:
    """Return all orders with the given status."""
    return read_table(spark, folder, ORDERS).filter(F.col("order_status") == status)


ORDERS_IN_STATUS_SQL = "SELECT * FROM shop_orders WHERE order_status = 'processing'"


def order_lookup(
    spark: SparkSession, folder: str, order_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return item totals for the given orders, defaulting to the ten with the most payments.

    IDs without items are silently skipped. The default list also includes one such ID.
    """
    items, payments = read_tables(spark, folder, ITEMS, PAYMENTS)
    if order_ids is None:
        by_payment_count = orders.compute_payment_totals(payments).orderBy(
            F.desc("nb_payments"), "order_id"
        )
        order_ids = [
            row.order_id for row in by_payment_count.select("order_id").take(10)
        ]
        order_ids.append("no-such-order")
    return cast_decimals_to_double(orders.look_up_orders(items, order_ids))


ORDER_LOOKUP_SQL = f"""
SELECT * FROM ({ORDER_ITEM_TOTALS_SQL}) WHERE order_id IN (
    SELECT order_id FROM order_payments GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 10
)
"""


def payment_sequence(
    spark: SparkSession, folder: str, lengths: Sequence[int] = (4, 10, 29)
) -> DataFrame:
    """Return the payment sequences of orders whose payment count is in ``lengths``."""
    return cast_decimals_to_double(
        orders.get_payment_sequences(read_table(spark, folder, PAYMENTS), lengths)
    )


PAYMENT_SEQUENCE_SQL = f"""
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential) AS row_no,
       payment_sequential, payment_type, payment_value::DOUBLE AS payment_value,
       nb_payments, payment_amount
FROM order_payments JOIN ({ORDER_PAYMENT_TOTALS_SQL}) USING (order_id)
WHERE nb_payments IN (4, 10, 29)
"""


def payments_at_position(
    spark: SparkSession, folder: str, position: int = 4
) -> DataFrame:
    """Return the payments at the given position in their order's payment sequence."""
    payments = read_table(spark, folder, PAYMENTS)
    return cast_decimals_to_double(
        payments.filter(F.col("payment_sequential") == position)
    )


PAYMENTS_AT_POSITION_SQL = """
SELECT * REPLACE (payment_value::DOUBLE AS payment_value)
FROM order_payments WHERE payment_sequential = 4
"""


def orders_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Rank orders by total amount and by item count."""
    return cast_decimals_to_double(
        orders.rank_orders(orders.compute_item_totals(read_table(spark, folder, ITEMS)))
    )


ORDERS_RANKED_SQL = f"""
SELECT order_id, number_of_items, due::DOUBLE AS total_amount,
       row_number() OVER (ORDER BY due DESC, number_of_items DESC, order_id) AS rank_by_amount,
       row_number() OVER (ORDER BY number_of_items DESC, order_id) AS rank_by_items
FROM ({EXACT_ITEM_TOTALS_SQL})
"""


def top_orders(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the ``count`` orders with the largest item totals."""
    totals = orders.compute_item_totals(read_table(spark, folder, ITEMS))
    return cast_decimals_to_double(
        get_top_n_rows(totals, orders.amount_desc_order(), count)
    )


TOP_ORDERS_SQL = f"""
SELECT rank_by_amount AS rank_no, order_id, number_of_items, total_amount
FROM ({ORDERS_RANKED_SQL}) WHERE rank_by_amount <= 10
"""


def bottom_payments(spark: SparkSession, folder: str, count: int = 8) -> DataFrame:
    """Return the ``count`` orders with the smallest payment totals."""
    totals = orders.compute_payment_totals(read_table(spark, folder, PAYMENTS)).drop(
        "nb_payments"
    )
    return cast_decimals_to_double(
        get_top_n_rows(totals, ["payment_amount", "order_id"], count)
    )


BOTTOM_PAYMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY paid, order_id) AS rank_no, order_id,
       paid::DOUBLE AS payment_amount
FROM ({EXACT_PAYMENT_TOTALS_SQL}) QUALIFY rank_no <= 8
"""
