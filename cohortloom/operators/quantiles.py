"""Exact quantiles from a distributed cumulative distribution.

Spark's built-in exact percentile collects a group's distinct values in one task. This module counts
values first, then accumulates the counts over sorted ranges, so a quantile is a plain aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.ordering import with_running_totals


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``feature`` and ``value``, keeping ``id_cols``."""
    pairs = ", ".join(f"'{name}', CAST(`{name}` AS DOUBLE)" for name in features)
    return df.selectExpr(
        *id_cols, f"stack({len(features)}, {pairs}) AS (feature, value)"
    )


def compute_cumulative_counts(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``nb``, ``nb_upto`` and ``nb_total`` for each group and distinct ``value``.

    These are the value's count, its cumulative count and the group total, all excluding nulls.
    Nulls keep a row with ``nb`` 0 and are counted in ``nb_rows``, so all-null groups are retained.
    """
    counts = values.groupBy(*by, "value").agg(
        F.count("value").alias("nb"), F.count("*").alias("nb_rows")
    )
    return with_running_totals(counts, ["value"], {"nb": F.col("nb")}, by)


def percentile(percent: int) -> Column:
    """Aggregate cumulative counts to a percentile, interpolated at position p * (n - 1)."""
    position = f"({percent} * (nb_total - 1))"
    lower = f"double(min(value) FILTER (WHERE nb_upto > {position} div 100))"
    upper = f"double(min(value) FILTER (WHERE nb_upto > ({position} + 99) div 100))"
    return F.expr(f"{lower} + ({upper} - {lower}) * (max({position} % 100) / 100)")


def mean() -> Column:
    """Aggregate the output of ``compute_cumulative_counts`` to the mean of its non-null values."""
    return F.expr("try_divide(double(sum(value * nb)), sum(nb))")


def approximate_quartiles(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each feature's quartiles in one pass, with memory bounded by ``rank_error``."""
    accuracy = round(1 / rank_error)
    sketches = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("nb_values"),
            F.percentile_approx(
                F.col(name).cast("double"), [0.25, 0.5, 0.75], accuracy
            ).alias("q"),
        )
        for name in features
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .selectExpr("*", "explode(array(1, 2, 3)) AS quartile")
        .selectExpr("feature", "quartile", "nb_values", "q[quartile - 1] AS estimate")
    )
