"""Queries that run a feature job with a new output directory and return the written data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.dates import month_range
from cohortloom.jobs import features
from cohortloom.jobs.features import ACTIVE, EVERYONE, SILENT
from cohortloom.jobs.incremental import RfmsStore, split_deliveries_by_date
from cohortloom.plans.customers import CUSTOMER_RFMS_SQL
from cohortloom.runtime import make_unique_path
from cohortloom.sources.keyed_table import VERSION
from cohortloom.sources.schemas import PURCHASED_AT
from cohortloom.sources.tables import read_shop

SNAPSHOT_MONTHS = tuple(month_range("2017-12", "2018-09"))


def rfms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build three RFMS tables from CSV files: all customers, reviewers and non-reviewers."""
    output_path = make_unique_path(spark, "rfms")
    features.run_rfms(spark, folder, output_path)
    return features.read_datasets(spark, output_path, EVERYONE, ACTIVE, SILENT)


def reviewer_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export reviewers and non-reviewers from typed tables, excluding orders with no customer."""
    output_path = make_unique_path(spark, "rfms")
    features.export_by_review_status(spark, folder, output_path)
    return features.read_datasets(spark, output_path, ACTIVE, SILENT)


REVIEWER_EXPORT_SQL = f"""
SELECT if(review_score IS NULL, '{SILENT}', '{ACTIVE}') AS dataset, *
FROM ({CUSTOMER_RFMS_SQL}) WHERE customer_unique_id IS NOT NULL
"""


def rfms_monthly_snapshots(
    spark: SparkSession, folder: str, split_dates: Sequence[str] = SNAPSHOT_MONTHS
) -> DataFrame:
    """Return point-in-time RFMS features as of the start of each month, for backtesting."""
    output_path = make_unique_path(spark, "snapshots")
    return features.run_snapshots(spark, folder, output_path, split_dates).drop(
        PURCHASED_AT
    )


RFMS_MONTHLY_SNAPSHOTS_SQL = """
WITH all_orders AS (FROM shop_orders), all_reviews AS (FROM order_reviews)
""" + " UNION ALL ".join(
    f"""
    SELECT '{month}' AS split_date, customer_unique_id, recency, frequency, monetary, review_score
    FROM (
        WITH shop_orders AS (FROM all_orders WHERE order_purchase_timestamp <= '{month}-01'),
             order_reviews AS (FROM all_reviews WHERE review_answer_timestamp <= '{month}-01')
        FROM ({CUSTOMER_RFMS_SQL})
    ) WHERE customer_unique_id IS NOT NULL
    """ for month in SNAPSHOT_MONTHS
)


def rfms_incremental_upsert(
    spark: SparkSession, folder: str, boundaries: Sequence[str] = ("2018-01", "2018-05")
) -> DataFrame:
    """Build the RFMS table incrementally by upserting the shop's history in date-based batches.

    ``last_delivery`` is the ID of the latest batch containing an order or review for the customer.
    """
    store = RfmsStore(spark, make_unique_path(spark, "rfms-store"))
    for batch_id, batch in split_deliveries_by_date(
        read_shop(spark, folder), boundaries
    ):
        store.merge_delivery(batch_id, batch)
    return (
        store.read()
        .withColumn("last_delivery", F.col(VERSION).cast("int"))
        .drop(VERSION)
    )


RFMS_WITH_LAST_DELIVERY_SQL = f"""
WITH events AS (
    SELECT customer_id, order_purchase_timestamp AS moment FROM shop_orders
    UNION ALL
    SELECT customer_id, review_answer_timestamp FROM shop_orders JOIN order_reviews USING (order_id)
), latest AS (
    SELECT customer_unique_id AS person,
           max(CASE WHEN moment < '2018-01-01' THEN 1 WHEN moment < '2018-05-01' THEN 2 ELSE 3 END)
               AS last_delivery
    FROM events LEFT JOIN shop_customers USING (customer_id) GROUP BY person
)
SELECT * EXCLUDE (person)
FROM ({CUSTOMER_RFMS_SQL}) JOIN latest ON person IS NOT DISTINCT FROM customer_unique_id
"""
