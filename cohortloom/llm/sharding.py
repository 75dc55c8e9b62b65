"""Deterministically shuffle a table into equal-sized shards using only Spark SQL.

Rows are numbered in key order. A seeded Feistel network permutes the row numbers, which are then
assigned to shards round-robin. A row's position therefore depends only on its row number, the row
count and the seed, regardless of the input file layout or partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.documents import unused_column_name
from cohortloom.operators.ordering import with_rank
from cohortloom.runtime import materialize

FEISTEL_ROUNDS = 8


def _int_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def permuted(index: Column, size: int, seed: int) -> Column:
    """Map ``index`` through a pseudo-random permutation of ``0 .. size - 1``.

    The Feistel network permutes a nearly square grid of at least ``size`` cells (Black and Rogaway,
    CT-RSA 2002). Out-of-range values are re-encrypted until they fall in range (cycle walking).
    No cell is visited twice, so the number of extra cells, below sqrt(size), bounds the iterations.
    """
    height = math.isqrt(max(size - 1, 0)) + 1
    width = max(-(-size // height), 1)
    rounds = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))

    def apply_round(value: Column, round_no: Column) -> Column:
        left = _int_div(value, width)
        right = value % width
        mask = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_no, right), F.lit(height)
        )
        return right * height + (left + mask) % height

    def reencrypt(value: Column, _: Column) -> Column:
        return F.when(value < size, value).otherwise(
            F.aggregate(rounds, value, apply_round)
        )

    def cycle_walk(value: Column) -> Column:
        iterations = F.array_repeat(F.lit(0), height * width - size)
        return F.when(value < size, value).otherwise(
            F.aggregate(iterations, value, reencrypt)
        )

    return F.aggregate(rounds, index.cast("long"), apply_round, cycle_walk)


def _with_row_number(df: DataFrame, key: str, output_col: str) -> tuple[DataFrame, int]:
    """Return ``df`` with a 1-based row number in ``output_col``, along with the row count."""
    join_key = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("value"))
    keys = df.select(join_key.alias("key"))
    nb_rows, nb_keys = keys.agg(F.count("*"), F.count_distinct("key")).first()
    if nb_keys == nb_rows:
        ranks = with_rank(keys, ["key.missing", "key.value"]).select(
            F.struct("*").alias(output_col)
        )
        ranked = df.join(ranks, join_key == F.col(output_col)["key"])
        return ranked.withColumn(output_col, F.col(output_col)["rank_no"]), nb_rows
    # Keys are not unique, so sort full rows. The serial spreads identical rows across partitions.
    packed = df.select(F.struct("*").alias("row"), join_key.alias("key")).withColumns(
        {
            "content": F.xxhash64(F.to_json("row")),
            "serial": F.monotonically_increasing_id(),
        }
    )
    ranked = with_rank(materialize(packed), ["key", "content", "serial"])
    return ranked.select("row.*", F.col("rank_no").alias(output_col)), nb_rows


def assign_shards(
    df: DataFrame, nb_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, 0-based ``slot`` within that shard.

    Shard sizes differ by at most one row. Every row gets a unique position: null keys are numbered
    last, and duplicate keys are ordered by a hash of the row. Existing ``shard`` and ``slot``
    columns are overwritten; all others are preserved, including nulls. Empty input produces empty
    output.
    """
    if nb_shards < 1:
        raise ValueError("nb_shards must be at least 1")
    temp_col = unused_column_name(df)
    numbered, nb_rows = _with_row_number(df, key, temp_col)
    position = F.col(temp_col)
    shard_cols = {
        "shard": (position % nb_shards).cast("int"),
        "slot": _int_div(position, nb_shards),
    }
    shuffled = numbered.withColumn(temp_col, permuted(position - 1, nb_rows, seed))
    return shuffled.withColumns(shard_cols).drop(temp_col)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows in slot order to a new ``path``, partitioned as ``shard=S/first_slot=N``."""
    (
        sharded.withColumn("first_slot", F.col("slot") - F.col("slot") % rows_per_file)
        .repartition("shard", "first_slot")
        .sortWithinPartitions("shard", "first_slot", "slot")
        .write.partitionBy("shard", "first_slot")
        .parquet(path)
    )


def read_shard(
    spark: SparkSession, path: str, shard: int, from_slot: int = 0
) -> DataFrame:
    """Read one shard in slot order, starting at ``from_slot`` to resume a training run."""
    predicate = (F.col("shard") == shard) & (F.col("slot") >= from_slot)
    return spark.read.parquet(path).filter(predicate).drop("first_slot").orderBy("slot")
