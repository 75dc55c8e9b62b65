"""Partition pairwise comparisons within arbitrarily large groups into bounded-size tiles.

Each ``group`` of ``node`` rows is split into blocks, and a *tile* is a pair of blocks to compare.
Members already resolved against each other (``settled``) go in separate blocks, which are paired
only with blocks of unresolved (*loose*) members. A group with no unresolved members produces no
tiles. Pairs are generated only inside the task that processes their tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    concat_ranges,
    slice_by_size,
    run_starts,
    rebatch_by_group,
)

BLOCK_NODES = 512
BLOCK_BYTES = 2 << 20
PAIRS_AT_ONCE = 1 << 15
MOST_LOOSE_BLOCKS = 8

_TILE_KEYS = ["group", "tile"]


def required_blocks(nb_nodes: Column, nb_bytes: Column | int = 0) -> Column:
    """Return the number of blocks needed for the given node count and total text size in bytes."""
    return F.ceil(F.greatest(nb_nodes / BLOCK_NODES, F.lit(nb_bytes) / BLOCK_BYTES))


def is_oversized(count_col: str = "nb_loose") -> Column:
    """Flag groups with enough unresolved blocks to be worth splitting before comparison."""
    return F.col(count_col) > MOST_LOOSE_BLOCKS


def _assign_block(nb_blocks: str) -> Column:
    """Hash a node to a block. Including the group varies which nodes share a block per group."""
    return F.pmod(F.xxhash64("group", "node"), nb_blocks)


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "side")


def diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each of a group's ``nb_blocks`` blocks only with itself."""
    tiled = members.withColumns(
        {"tile": _assign_block("nb_blocks"), "side": F.lit(0).cast("tinyint")}
    )
    return _partition_by_tile(tiled.drop("nb_blocks"))


def mark_all_unsettled(members: DataFrame) -> DataFrame:
    """Mark all members as unresolved and rename ``nb_blocks`` as ``open_tiles`` expects."""
    unresolved = members.withColumns({"settled": F.lit(False), "nb_settled": F.lit(0)})
    return unresolved.withColumnRenamed("nb_blocks", "nb_loose")


def open_tiles(members: DataFrame) -> DataFrame:
    """Pair a group's ``nb_loose`` blocks with each other and with its ``nb_settled`` blocks.

    ``side`` is 0 when a block is paired with itself, otherwise -1 for the lower-numbered block and
    1 for the higher.
    """
    settled = F.col("settled")
    nb_loose = F.col("nb_loose")
    nb_blocks = nb_loose + F.col("nb_settled")
    block = F.when(settled, nb_loose + _assign_block("nb_settled")).otherwise(
        _assign_block("nb_loose")
    )
    nb_paired_blocks = F.when(settled, nb_loose).otherwise(nb_blocks)
    return _partition_by_tile(
        members.filter(nb_loose > 0)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), nb_paired_blocks - 1)))
        .withColumn(
            "tile", F.least("block", "other") * nb_blocks + F.greatest("block", "other")
        )
        .withColumn("side", F.expr("tinyint(sign(block - other))"))
        .drop("block", "other", "settled", "nb_loose", "nb_settled")
    )


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], payload_col: str
) -> Iterator[pa.Table]:
    """Rebatch a task's rows without splitting tiles. ``payload_col`` names the widest column."""
    return rebatch_by_group(batches, _TILE_KEYS, BLOCK_BYTES, payload_col)


def iter_tile_pairs(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile's pairs in bounded-size chunks."""
    side = tiles["side"].to_numpy()
    row_indices = np.arange(len(tiles))
    starts = run_starts(*(tiles[name].to_numpy() for name in _TILE_KEYS))
    sizes = np.diff(starts, append=len(tiles))
    ends = np.repeat(starts + sizes, sizes)
    nb_right_rows = np.repeat(np.add.reduceat(side > 0, starts), sizes)
    pair_counts = np.select(
        [side == 0, side < 0], [ends - row_indices - 1, nb_right_rows]
    )
    for chunk in slice_by_size(pair_counts, PAIRS_AT_ONCE):
        left = np.repeat(row_indices[chunk], pair_counts[chunk])
        yield left, ends[left] - 1 - concat_ranges(pair_counts[chunk])
