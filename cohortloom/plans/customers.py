"""Customer-level queries: the RFMS table and its splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.dates import DEFAULT_SPLIT_DATE
from cohortloom.operators import rfms
from cohortloom.operators.ordering import with_rank
from cohortloom.operators.personas import profile_groups
from cohortloom.plans.orders import EXACT_ORDER_FACTS_SQL
from cohortloom.sources.schemas import (
    CUSTOMERS,
    FEATURES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    CUSTOMER_KEY,
    LOCATION_COLUMNS,
)
from cohortloom.sources.tables import read_shop, read_tables


def read_cohorts(
    spark: SparkSession, folder: str, split_date: str = DEFAULT_SPLIT_DATE
) -> tuple[DataFrame, DataFrame]:
    """Return the baseline and current cohorts of the shop in ``folder``, with unscaled features."""
    return rfms.split_cohorts(rfms.build_features(read_shop(spark, folder)), split_date)


def customer_rfms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's RFMS features, last purchase time and most frequent location."""
    return rfms.build_rfms(read_shop(spark, folder))


MOST_FREQUENT_LOCATIONS_SQL = ", ".join(f"""(
        SELECT {location_col} FROM facts
        WHERE customer_unique_id = person.customer_unique_id AND {location_col} IS NOT NULL
        GROUP BY {location_col} ORDER BY count(*) DESC, {location_col} LIMIT 1
    ) AS {location_col}""" for location_col in LOCATION_COLUMNS)
CUSTOMER_RFMS_SQL = f"""
WITH facts AS ({EXACT_ORDER_FACTS_SQL})
SELECT *, {MOST_FREQUENT_LOCATIONS_SQL}
FROM (
    SELECT customer_unique_id, min(recency) AS recency, count(customer_unique_id) AS frequency,
           sum(monetary)::DOUBLE AS monetary,
           round(sum(round(review_score * 10)) / count(review_score)) / 10 AS review_score,
           max(order_purchase_timestamp) AS order_purchase_timestamp
    FROM facts GROUP BY customer_unique_id
) person
"""


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Return RFM features per known customer, for a shop that has no reviews."""
    return rfms.build_rfm(
        *read_tables(spark, folder, ORDERS, CUSTOMERS, ITEMS, PAYMENTS)
    )


CUSTOMER_RFM_SQL = f"""
SELECT * EXCLUDE (review_score) FROM ({CUSTOMER_RFMS_SQL}) WHERE customer_unique_id IS NOT NULL
"""


def _read_with_review_group(spark: SparkSession, folder: str) -> DataFrame:
    customers = rfms.build_features(read_shop(spark, folder))
    return customers.withColumn("review_group", rfms.review_group())


REVIEW_GROUPS_SQL = f"""
SELECT *, if(review_score IS NULL, 'silent', 'active') AS review_group FROM ({CUSTOMER_RFMS_SQL})
"""


def customers_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by purchase frequency within each review group."""
    customers = _read_with_review_group(spark, folder).select(
        CUSTOMER_KEY, "review_group", "frequency"
    )
    return with_rank(
        customers, [F.desc("frequency"), CUSTOMER_KEY], by=["review_group"]
    )


CUSTOMERS_RANKED_SQL = f"""
SELECT customer_unique_id, review_group, frequency,
       row_number() OVER (
           PARTITION BY review_group ORDER BY frequency DESC, customer_unique_id
       ) AS rank_no
FROM ({REVIEW_GROUPS_SQL})
"""


def reviewer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return group sizes and feature statistics for customers with and without a review score."""
    profiles = profile_groups(_read_with_review_group(spark, folder), "review_group")
    return profiles.withColumn("share", 100 * F.col("share")).withColumnRenamed(
        "share", "customers_pct"
    )


FEATURE_MEAN_MEDIAN_SQL = ", ".join(
    f"avg({name}) AS {name}_mean, median({name}::DOUBLE) AS {name}_median"
    for name in FEATURES
)
REVIEWER_PROFILE_SQL = f"""
SELECT review_group, count(*) AS nb_customers,
       100 * count(*) / sum(count(*)) OVER () AS customers_pct, {FEATURE_MEAN_MEDIAN_SQL}
FROM ({REVIEW_GROUPS_SQL}) GROUP BY review_group
"""


def baseline_cutoff(
    spark: SparkSession, folder: str, split_date: str = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Return the baseline (training) and current (scoring) customers, labelled by ``cohort``."""
    baseline, current = read_cohorts(spark, folder, split_date)
    return baseline.unionByName(current)


BASELINE_CUTOFF_SQL = f"""
SELECT customer_unique_id,
       if(order_purchase_timestamp <= TIMESTAMP '2017-12-01', 'baseline', 'current') AS cohort,
       recency, frequency, monetary, review_score, order_purchase_timestamp
FROM ({CUSTOMER_RFMS_SQL})
WHERE customer_unique_id IS NOT NULL AND monetary IS NOT NULL AND review_score IS NOT NULL
"""
