"""Ranks and running totals that avoid processing a large group in a single task.

Rows are sorted into evenly sized range partitions. Each partition counts or sums its own rows,
offset by the subtotals of the preceding partitions. Only those subtotals, one per partition and
group, go through a group-wide window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.runtime import (
    broadcast_if_small,
    materialize_with_count,
    materialize_with_metrics,
)

SortOrder = Sequence[Column | str]

_RANGE_KEY = ["_group", "_range"]


def _range_partition_and_sort(
    frame: DataFrame, order: SortOrder, by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Sort the rows and add ``_group``, ``_range`` and a ``_serial`` that is sequential per partition.

    Also returns whether adaptive query execution coalesced all rows into a single partition.
    """
    sorted_df, metrics = materialize_with_metrics(
        frame.orderBy(*by, *order).select(
            "*",
            # A struct is a null-safe join key, and is defined even when ``by`` is empty.
            F.struct(F.lit(0).alias("_all"), *by).alias("_group"),
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_serial"),
        ),
        last=F.max("_range"),
    )
    return sorted_df, not metrics["last"]


def _with_subtotals(sorted_df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
    """Add each amount's group sum over preceding partitions (``_before``) and overall (``_total``)."""
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals, nb_subtotals = materialize_with_count(
        sorted_df.groupBy(*_RANGE_KEY)
        .agg(
            F.min("_serial").alias("_first"),
            *(F.sum(a).alias(n) for n, a in amounts.items()),
        )
        .select(
            *_RANGE_KEY,
            "_first",
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_before")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    return sorted_df.join(broadcast_if_small(subtotals, nb_subtotals), _RANGE_KEY)


def with_running_totals(
    frame: DataFrame,
    order: SortOrder,
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_upto`` and ``<name>_total`` for each amount, within each ``by`` group.

    ``<name>_upto`` is the cumulative sum in ``order``, including the current row.
    """
    sorted_df, is_single_partition = _range_partition_and_sort(frame, order, by)
    partition_window = Window.partitionBy(*_RANGE_KEY)
    running_window = partition_window.orderBy("_serial").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_cols = []
    for name, amount in amounts.items():
        offset = F.lit(0) if is_single_partition else F.col(f"{name}_before")
        total = (
            F.sum(amount).over(partition_window)
            if is_single_partition
            else F.col(f"{name}_total")
        )
        running_total = offset + F.sum(amount).over(running_window)
        total_cols += [
            running_total.alias(f"{name}_upto"),
            total.alias(f"{name}_total"),
        ]
    df = sorted_df if is_single_partition else _with_subtotals(sorted_df, amounts)
    return df.select(*frame.columns, *total_cols)


def with_rank(
    frame: DataFrame,
    order: SortOrder,
    rank_col: str = "rank_no",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``, which must have no ties."""
    sorted_df, is_single_partition = _range_partition_and_sort(frame, order, by)
    if is_single_partition and not by:
        return sorted_df.selectExpr(*frame.columns, f"_serial + 1 AS {rank_col}")
    with_offsets = _with_subtotals(sorted_df, {"_rows": F.lit(1)})
    return with_offsets.selectExpr(
        *frame.columns, f"_rows_before + _serial - _first + 1 AS {rank_col}"
    )


def get_top_n_rows(
    frame: DataFrame, order: SortOrder, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group in ``order``, with a 1-based ``rank_no``.

    Spark pushes limits of up to 1,000 into every task before the shuffle, so a large group costs
    no more than a small one.
    """
    if not by:
        frame = frame.orderBy(*order).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_rows = frame.withColumn("rank_no", row_number).filter(F.col("rank_no") <= n)
    return top_rows.select(F.col("rank_no").cast("long"), *frame.columns)
