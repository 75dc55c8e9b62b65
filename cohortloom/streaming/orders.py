"""Maintain per-order review score and reconciliation tables from streams.

Both run the batch operator as a streaming aggregation. There is deliberately no watermark: a review
or payment may arrive months late and must still be included. The state is a few numbers per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.functions.amounts import cast_decimals_to_double
from cohortloom.operators.audit import reconcile_order_totals
from cohortloom.operators.orders import compute_review_scores
from cohortloom.sources.keyed_table import VERSION, KeyedTable
from cohortloom.streaming.feeds import start


def _table(spark: SparkSession, output_folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_folder}/orders", ["order_id"])


def start_review_scores(
    reviews: DataFrame, output_folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each order's score, review count and latest answer timestamp."""
    scores = compute_review_scores(
        reviews, F.max("review_answer_timestamp").alias("last_answered_at")
    )
    table = _table(reviews.sparkSession, output_folder)
    return start(scores, table.upsert, output_folder, interval)


def start_reconciliation(
    items: DataFrame,
    payments: DataFrame,
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that reconciles each order's item and payment totals, in any arrival order."""
    reconciled_orders = cast_decimals_to_double(reconcile_order_totals(items, payments))
    table = _table(items.sparkSession, output_folder)
    return start(reconciled_orders, table.upsert, output_folder, interval)


def read_orders(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the per-order table that either streaming query maintains in ``output_folder``."""
    return _table(spark, output_folder).read().drop(VERSION)
