"""Queries that profile the source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import profiling
from cohortloom.operators.rfms import build_features
from cohortloom.plans.customers import CUSTOMER_RFMS_SQL
from cohortloom.plans.orders import ORDER_FACTS_SQL, order_facts
from cohortloom.sources.schemas import (
    CUSTOMERS,
    FEATURES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    CUSTOMER_KEY,
    LOCATION_COLUMNS,
    PURCHASED_AT,
    REVIEWS,
    SCHEMAS,
    TIMESTAMP,
)
from cohortloom.sources.tables import read_shop, read_tables

ColumnSelection = Mapping[str, Sequence[str]]

ALL_COLUMNS = {name: schema.names for name, schema in SCHEMAS.items()}
NUMERIC_COLUMNS = {
    ITEMS: ["order_item_id", "price", "freight_value"],
    PAYMENTS: ["payment_sequential", "payment_installments", "payment_value"],
    REVIEWS: ["review_score"],
}
TIMESTAMP_COLUMNS = {
    name: [field.name for field in SCHEMAS[name] if field.dataType == TIMESTAMP]
    for name in (ORDERS, ITEMS, REVIEWS)
}
CATEGORICAL_COLUMNS = {
    ORDERS: ["order_status"],
    CUSTOMERS: ["customer_state"],
    ITEMS: ["product_id"],
    PAYMENTS: ["payment_type"],
    REVIEWS: ["review_score"],
}
HIGH_CARDINALITY_COLUMNS = {
    CUSTOMERS: [CUSTOMER_KEY, "customer_zip_code_prefix", "customer_city"],
    ITEMS: ["product_id", "seller_id"],
}
SKEWED_COLUMNS = {
    ORDERS: ["order_status"],
    CUSTOMERS: ["customer_city"],
    ITEMS: ["product_id"],
}
GROUPING_KEYS = {
    ITEMS: ["order_id"],
    PAYMENTS: ["order_id"],
    REVIEWS: ["order_id"],
    CUSTOMERS: [CUSTOMER_KEY],
}
CANDIDATE_KEYS = {
    ORDERS: [["order_id"], ["customer_id"]],
    CUSTOMERS: [["customer_id"], [CUSTOMER_KEY]],
    ITEMS: [["order_id"], ["order_id", "order_item_id"]],
    PAYMENTS: [["order_id"], ["order_id", "payment_sequential"]],
    REVIEWS: [["review_id"], ["order_id"], ["review_id", "order_id"]],
}
BREAKDOWNS = [
    (PAYMENTS, "payment_value", "payment_type"),
    (ITEMS, "price", "product_id"),
    (ITEMS, "freight_value", "seller_id"),
]


def _read_selected_columns(
    spark: SparkSession, folder: str, selection: ColumnSelection
) -> profiling.Tables:
    tables = read_tables(spark, folder, *selection)
    return {
        name: table.select(*selection[name]) for name, table in zip(selection, tables)
    }


def _build_per_column_sql(selection: ColumnSelection, statement: str) -> str:
    """Build a UNION ALL of ``statement`` over each selected column, exposed as ``cells(v)``."""
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, *
        FROM (WITH cells AS (SELECT {column} AS v FROM {table}) {statement})
        """ for table, columns in selection.items() for column in columns)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, non-null values and nulls in every column."""
    return profiling.count_nulls(read_shop(spark, folder).by_name())


PRESENCE_SQL = """
SELECT count(*) AS nb_rows, count(v) AS nb_present, count(*) FILTER (v IS NULL) AS nb_missing
FROM cells
"""
NULL_COUNTS_SQL = _build_per_column_sql(ALL_COLUMNS, PRESENCE_SQL)


def order_facts_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each column of the order facts after the joins."""
    return profiling.count_nulls({"order_facts": order_facts(spark, folder)})


ORDER_FACTS_COMPLETENESS_SQL = (
    f"WITH order_facts AS ({ORDER_FACTS_SQL})"
    + _build_per_column_sql(
        {
            "order_facts": [
                "order_id",
                CUSTOMER_KEY,
                PURCHASED_AT,
                "recency",
                *FEATURES[2:],
                *LOCATION_COLUMNS,
            ]
        },
        PRESENCE_SQL,
    )
)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each column's exact distinct count and its percentage of the row count."""
    return profiling.count_distinct_values(read_shop(spark, folder).by_name())


DISTINCT_COUNTS_SQL = _build_per_column_sql(
    ALL_COLUMNS,
    """
    SELECT count(*) AS nb_rows, count(DISTINCT v) AS nb_distinct,
           100 * nb_distinct / nullif(nb_rows, 0) AS distinct_pct
    FROM cells
    """,
)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each column's distinct count without shuffling the input rows."""
    return profiling.approximate_distinct_counts(read_shop(spark, folder).by_name())


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each single-column or composite candidate key is unique in its table."""
    return profiling.check_key_uniqueness(
        read_shop(spark, folder).by_name(), CANDIDATE_KEYS
    )


KEY_UNIQUENESS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{"+".join(key)}' AS key_columns, count(*) AS nb_rows,
           count(DISTINCT ({", ".join(key)})) AS nb_distinct, nb_rows = nb_distinct AS is_key
    FROM {table}
    """ for table, keys in CANDIDATE_KEYS.items() for key in keys)


def value_counts(
    spark: SparkSession, folder: str, columns: ColumnSelection = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Build full frequency tables, by default of status, state, product, payment type and score."""
    return profiling.count_values(_read_selected_columns(spark, folder, columns))


RANKED_VALUES_SQL = """
SELECT v::VARCHAR AS value_text, count(*) AS nb_rows,
       row_number() OVER (ORDER BY count(*) DESC, v::VARCHAR) AS rank_no
FROM cells WHERE v IS NOT NULL GROUP BY v
"""
VALUE_COUNTS_SQL = _build_per_column_sql(CATEGORICAL_COLUMNS, RANKED_VALUES_SQL)


def profile_top_values(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Return the most frequent values of each high-cardinality column and their share of rows."""
    return profiling.get_top_values(
        _read_selected_columns(spark, folder, HIGH_CARDINALITY_COLUMNS), count
    )


PROFILE_TOP_VALUES_SQL = _build_per_column_sql(
    HIGH_CARDINALITY_COLUMNS,
    f"""
    SELECT rank_no, value_text, nb_rows, nb_rows / sum(nb_rows) OVER () AS share,
           sum(nb_rows) OVER (ORDER BY rank_no) / sum(nb_rows) OVER () AS cumulative_share
    FROM ({RANKED_VALUES_SQL}) QUALIFY rank_no <= 20
    """,
)


def rows_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distributions of items, payments and reviews per order, and rows per customer."""
    return profiling.count_rows_per_key(
        _read_selected_columns(spark, folder, GROUPING_KEYS)
    )


KEY_SIZES_SQL = _build_per_column_sql(
    GROUPING_KEYS,
    """
    SELECT nb_rows, count(*) AS nb_keys, 100 * count(*) / sum(count(*)) OVER () AS keys_pct
    FROM (SELECT count(*) AS nb_rows FROM cells GROUP BY v) GROUP BY nb_rows
    """,
)
ROWS_PER_KEY_SQL = f"SELECT * EXCLUDE (column_name) FROM ({KEY_SIZES_SQL})"


def lognormal_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a log-normal distribution to row counts per status, city and product to measure skew."""
    return profiling.fit_lognormal(
        _read_selected_columns(spark, folder, SKEWED_COLUMNS)
    )


LOGNORMAL_FIT_SQL = _build_per_column_sql(
    SKEWED_COLUMNS,
    f"""
    SELECT count(*) AS nb_groups, stddev_pop(ln(nb_rows)) AS shape, 0::DOUBLE AS loc,
           exp(avg(ln(nb_rows))) AS scale
    FROM ({RANKED_VALUES_SQL})
    """,
)


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for every numeric column."""
    return profiling.summarize(_read_selected_columns(spark, folder, NUMERIC_COLUMNS))


PROFILE_COLUMNS_SQL = _build_per_column_sql(
    NUMERIC_COLUMNS,
    """
    SELECT if(typeof(min(v)) = 'INTEGER', 'integer', 'money') AS data_type,
           count(*) - count(v) AS nb_missing, count(DISTINCT v) AS nb_distinct,
           min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS stddev,
           quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
           if(min(x) < max(x), avg(d * d * d) / pow(avg(d * d), 1.5), NULL) AS skewness
    FROM (SELECT v, v::DOUBLE AS x, v::DOUBLE - avg(v::DOUBLE) OVER () AS d FROM cells)
    """,
)


def profile_histograms(
    spark: SparkSession, folder: str, nb_bins: int = 20
) -> DataFrame:
    """Compute an equal-width histogram for every numeric column."""
    return profiling.compute_histograms(
        _read_selected_columns(spark, folder, NUMERIC_COLUMNS), nb_bins
    )


PROFILE_HISTOGRAMS_SQL = _build_per_column_sql(
    NUMERIC_COLUMNS,
    """
    SELECT bin::INTEGER AS bin_no,
           (20 * low + width * bin)::DOUBLE / 20 AS lower_edge,
           (20 * low + width * (bin + 1))::DOUBLE / 20 AS upper_edge,
           (SELECT count(*) FROM cells WHERE 20 * (v - low) >= width * bin
                AND (20 * (v - low) < width * (bin + 1) OR bin = 19 OR width = 0)) AS nb_rows
    FROM (SELECT min(v)::DECIMAL(30, 2) AS low, max(v) - low AS width FROM cells), range(20) t(bin)
    WHERE width > 0 OR (width = 0 AND bin = 0)
    """,
)


def profile_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by month for every timestamp column to reveal gaps and spikes."""
    return profiling.count_rows_by_month(
        _read_selected_columns(spark, folder, TIMESTAMP_COLUMNS)
    )


PROFILE_TIMESTAMPS_SQL = _build_per_column_sql(
    TIMESTAMP_COLUMNS,
    """
    SELECT strftime(v, '%Y-%m') AS month, count(*) AS nb_rows, min(v) AS earliest, max(v) AS latest
    FROM cells GROUP BY month
    """,
)


def profile_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise column correlations within items, payments and customer features."""
    shop = read_shop(spark, folder)
    return profiling.correlations(
        {
            ITEMS: shop.items.select(*NUMERIC_COLUMNS[ITEMS]),
            PAYMENTS: shop.payments.select(*NUMERIC_COLUMNS[PAYMENTS]),
            "customer_rfms": build_features(shop).select(*FEATURES),
        }
    )


PROFILE_CORRELATIONS_SQL = f"WITH customer_rfms AS ({CUSTOMER_RFMS_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{a}' AS column_a, '{b}' AS column_b, count(*) AS nb_pairs,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """
    for table, columns in {**NUMERIC_COLUMNS, "customer_rfms": FEATURES}.items()
    for a, b in combinations(sorted(columns), 2)
)


def profile_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and median payment by type, price by product and freight by seller."""
    tables = dict(zip((ITEMS, PAYMENTS), read_tables(spark, folder, ITEMS, PAYMENTS)))
    return profiling.summarize_by_category(
        (tables[name], *columns) for name, *columns in BREAKDOWNS
    )


PROFILE_BY_CATEGORY_SQL = " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure, {category} AS category, count({measure}) AS nb_values,
           avg({measure}::DOUBLE) AS mean, median({measure}::DOUBLE) AS median
    FROM {table} GROUP BY {category}
    """ for table, measure, category in BREAKDOWNS)
