"""Amounts and review scores, kept exact as decimals and integer tenths until the final step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def item_amount() -> Column:
    """Return an item's price plus freight, or 0 if either is null."""
    return F.coalesce(F.col("price") + F.col("freight_value"), F.lit(0))


def paid_amount() -> Column:
    """Return the payment value, or 0 if it is null."""
    return F.coalesce(F.col("payment_value"), F.lit(0))


def round_to_units(amount_col: str) -> Column:
    """Round an amount to whole currency units using half-even rounding."""
    return F.bround(amount_col, 0)


def totals_match() -> Column:
    """Return whether an order's rounded item and payment totals match; null if either is null."""
    return round_to_units("items_amount") == round_to_units("payment_amount")


def order_score_tenths(score_sum: Column, nb_scores: Column) -> Column:
    """Return an order's mean review score in integer tenths (half-even), or null if unscored."""
    return F.rint(F.try_divide(score_sum * 10, nb_scores)).cast("long")


def person_score(tenths_sum: Column, nb_orders: Column) -> Column:
    """Return a customer's mean order score, rounded half away from zero to one decimal place."""
    return F.round(F.try_divide(tenths_sum, nb_orders)) / 10


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Call this only after all arithmetic on them is done."""
    decimal_cols = [f.name for f in df.schema if isinstance(f.dataType, DecimalType)]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
