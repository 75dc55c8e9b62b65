"""Schemas for the five shop tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
MONEY = DecimalType(18, 2)
TIMESTAMP = TimestampNTZType()

ORDERS = "shop_orders"
CUSTOMERS = "shop_customers"
ITEMS = "order_items"
PAYMENTS = "order_payments"
REVIEWS = "order_reviews"

SCHEMAS: dict[str, StructType] = {
    ORDERS: (
        StructType()
        .add("order_id", TEXT, nullable=False)
        .add("customer_id", TEXT, nullable=False)
        .add("order_status", TEXT, nullable=False)
        .add("order_purchase_timestamp", TIMESTAMP, nullable=False)
        .add("order_approved_at", TIMESTAMP)
        .add("order_delivered_carrier_date", TIMESTAMP)
        .add("order_delivered_customer_date", TIMESTAMP)
        .add("order_estimated_delivery_date", TIMESTAMP)
    ),
    CUSTOMERS: (
        StructType()
        .add("customer_id", TEXT, nullable=False)
        .add("customer_unique_id", TEXT, nullable=False)
        .add("customer_zip_code_prefix", TEXT)
        .add("customer_city", TEXT)
        .add("customer_state", TEXT)
    ),
    ITEMS: (
        StructType()
        .add("order_id", TEXT, nullable=False)
        .add("order_item_id", INTEGER, nullable=False)
        .add("product_id", TEXT, nullable=False)
        .add("seller_id", TEXT)
        .add("shipping_limit_date", TIMESTAMP)
        .add("price", MONEY)
        .add("freight_value", MONEY)
    ),
    PAYMENTS: (
        StructType()
        .add("order_id", TEXT, nullable=False)
        .add("payment_sequential", INTEGER, nullable=False)
        .add("payment_type", TEXT)
        .add("payment_installments", INTEGER)
        .add("payment_value", MONEY)
    ),
    REVIEWS: (
        StructType()
        .add("review_id", TEXT, nullable=False)
        .add("order_id", TEXT, nullable=False)
        .add("review_score", INTEGER)
        .add("review_comment_title", TEXT)
        .add("review_comment_message", TEXT)
        .add("review_creation_date", TIMESTAMP)
        .add("review_answer_timestamp", TIMESTAMP)
    ),
}

# Archive of delivered CSV files, one per row. ``layout`` names the table schema the file follows.
CSV_ARCHIVE = "csv_exports"
CSV_FILES = (
    StructType()
    .add("file_id", LongType(), nullable=False)
    .add("file_name", TEXT, nullable=False)
    .add("layout", TEXT, nullable=False)
    .add("content", TEXT, nullable=False)
)

# Each customer record belongs to one order; this key identifies the customer across records.
CUSTOMER_KEY = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
LOCATION_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")
FEATURES = ("recency", "frequency", "monetary", "review_score")

# Cluster label for customers not assigned to any cluster.
NOISE = -1


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ValueError listing any ``columns`` that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, in order and cast to their declared types."""
    require_columns(df, schema.names, table_name)
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )
