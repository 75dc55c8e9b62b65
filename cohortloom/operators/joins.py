"""Join helpers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.runtime import is_small, materialize_with_count

MAX_HOT_KEYS = 64
LEAST_ROWS_PER_SALT = 1000


def listed(
    spark: SparkSession, column: str, values: Sequence[str | float]
) -> DataFrame:
    """Return one row per value, so a report joined to it also includes values with no data."""
    return spark.sql(f"SELECT explode(:all) AS {column}", {"all": list(values)})


def _estimate_salt_counts(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Estimate a salt count for each key hash that would fill over 25% of a shuffle partition."""
    nb_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nb_rows, top_keys = (
        rows.select(F.xxhash64(*on).alias("key"))
        .selectExpr(
            "count(*)", f"approx_top_k(key, {MAX_HOT_KEYS}, {64 * MAX_HOT_KEYS})"
        )
        .first()
    )
    bucket_size = max(nb_rows / (4 * nb_partitions), LEAST_ROWS_PER_SALT)
    return {
        key: math.ceil(count / bucket_size)
        for key, count in top_keys
        if count > bucket_size
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    identity: str | None = None,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``lookup``, salting skewed join keys.

    A frequent-items sketch detects hot keys. Their rows are spread over several salts, and only
    their lookup rows are replicated. Adaptive query execution (AQE) also splits hot keys and
    handles any that the sketch misses. However, AQE measures a join's input bytes rather than its
    output, and skips the split when a downstream step relies on the join's partitioning.

    The salt is a hash of the ``identity`` column, or of all columns if none is given. The sketch
    needs an extra scan of the join key; pass ``keys_from`` if it is cheaper to read than ``rows``.
    """
    salt_counts = _estimate_salt_counts(rows if keys_from is None else keys_from, on)
    if not salt_counts:
        return rows.join(lookup, list(on), how)
    salt_map = F.expr(
        f"map({', '.join(f'{key}L, {count}L' for key, count in salt_counts.items())})"
    )
    nb_salts = F.coalesce(F.try_element_at(salt_map, F.xxhash64(*on)), F.lit(1))
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(identity or "*"), nb_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), nb_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def join_counted(
    rows: DataFrame,
    lookup: DataFrame,
    nb_rows: int,
    on: Sequence[str],
    identity: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow ``lookup`` of at most ``nb_rows`` rows: broadcast if small, else salted."""
    if is_small(nb_rows):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, identity, how)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    identity: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Materialize and count ``lookup``, then join it using ``join_counted``."""
    return join_counted(rows, *materialize_with_count(lookup), on, identity, how)
