"""Spatial partitioning into compact, bounded-size blocks, turning distance joins into equi-joins."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.functions.geometry import (
    ROUNDING_TOLERANCE,
    to_coordinate_matrix,
    length,
)
from cohortloom.operators.joins import join_counted
from cohortloom.runtime import (
    GROUPS_PER_TASK,
    materialize,
    materialize_with_metrics,
    task_count,
)

BLOCK_SIZE = 1024
FANOUT = 128
SAMPLE_SIZE = 64 * FANOUT
VISITORS_PER_GROUP = 4096


class _KDNode(NamedTuple):
    """A node of a k-d tree. Points below ``at`` go to node ``next``, the others to ``next + 1``.

    For a leaf, ``axis`` is -1 and ``next`` is the index of its block among its siblings.
    """

    axis: int
    at: float
    next: int


_TREE_SCHEMA = "_cuts array<struct<axis: int, at: double, next: int>>, _depth long"
_KD_NODES_TYPE = pa.list_(
    pa.struct({"axis": pa.int32(), "at": pa.float64(), "next": pa.int32()})
)


def _find_best_split(sample: np.ndarray, least: int) -> tuple[int, float] | None:
    """Return the (axis, threshold) split nearest the median of the widest splittable axis.

    Each side must have ``least`` points or more. Return None if there is no such split.
    """
    for axis in np.argsort(-np.ptp(sample, axis=0), kind="stable"):
        values = np.sort(sample[:, axis])
        candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
        candidates = candidates[
            (candidates >= least) & (candidates <= len(values) - least)
        ]
        if len(candidates):
            split_idx = candidates[np.argmin(np.abs(candidates - len(values) / 2))]
            midpoint = (values[split_idx - 1] + values[split_idx]) / 2
            return axis, (
                midpoint if midpoint > values[split_idx - 1] else values[split_idx]
            )
    return None


def _build_kd_tree(
    sample: np.ndarray, max_leaf_size: float, least: int
) -> tuple[list[_KDNode], int]:
    """Build a k-d tree with up to ``FANOUT`` leaves and return its nodes and depth.

    The largest region is split first, until no splittable region exceeds ``max_leaf_size`` points.
    """
    heap = [(-len(sample), 0, 0, sample)]
    nodes = [None]
    num_leaves = 0
    max_depth = 0
    while heap:
        _, node_idx, depth, points = heapq.heappop(heap)
        within_fanout = len(heap) + num_leaves + 2 <= FANOUT
        split = (
            _find_best_split(points, least)
            if within_fanout and len(points) > max_leaf_size
            else None
        )
        if split is None:
            nodes[node_idx] = _KDNode(-1, 0.0, num_leaves)
            num_leaves = num_leaves + 1
            max_depth = max(max_depth, depth)
            continue
        nodes[node_idx] = _KDNode(*split, len(nodes))
        left_mask = points[:, nodes[node_idx].axis] < nodes[node_idx].at
        for child_points in (points[left_mask], points[~left_mask]):
            heapq.heappush(
                heap, (-len(child_points), len(nodes), depth + 1, child_points)
            )
            nodes.append(None)
    return nodes, max_depth


def parent_block() -> Column:
    """Return the parent block ID of each row's ``block``."""
    return F.expr(f"block div {FANOUT}")


def block_partition_id(
    num_partitions: int | Column, by: Sequence[str] = (), offset: Column | int = 0
) -> Column:
    """Return each block's partition ID. Sibling blocks are assigned round-robin, largest first."""
    parent_hash = F.hash(parent_block(), *by)
    return F.pmod(parent_hash + F.col("block") + offset, F.lit(num_partitions)).cast(
        "int"
    )


def group_in_partitions(
    df: DataFrame, num_partitions: int, number: Column, *key: str
) -> GroupedData:
    """Repartition by the partition ID ``number`` to avoid hash collisions, and group by ``key``."""
    assigned_df = df.withColumn(
        "_lane", F.pmod(number, F.lit(num_partitions)).cast("int")
    )
    return assigned_df.repartitionById(num_partitions, "_lane").groupBy("_lane", *key)


def _with_root_block(df: DataFrame) -> DataFrame:
    return df.withColumn("block", F.lit(0).cast("long"))


class _IndexLevel(NamedTuple):
    """One index level: a k-d tree for each oversized parent block, and the resulting blocks."""

    trees: DataFrame
    nb_trees: int
    depth: int
    blocks: DataFrame | None = None
    nb_blocks: int = 0


@dataclass(frozen=True)
class BlockIndex:
    """A k-d tree spatial index stored as DataFrames.

    ``points`` holds the input rows with their ``block``, and ``blocks`` holds each block's size and
    minimum bounding box. Each of the ``levels`` splits its parent blocks into up to ``FANOUT``
    children. Locating a row's block takes about seven comparisons per level, and no task ever
    holds the whole tree. Each ``by`` group is indexed separately; ``by`` values must not be null.
    """

    points: DataFrame
    axes: tuple[str, ...]
    by: tuple[str, ...]
    blocks: DataFrame
    levels: tuple[_IndexLevel, ...]
    nb_points: int
    nb_blocks: int
    largest: int

    @classmethod
    def build(
        cls,
        points: DataFrame,
        axes: Sequence[str],
        by: Sequence[str] = (),
        least: int = 1,
    ) -> BlockIndex:
        """Partition materialized ``points`` into blocks of about ``BLOCK_SIZE``, at most twice that.

        Identical points cannot be split, so deduplicate them first. With high probability, each
        block holds ``least`` points or more. The result does not depend on row order.
        """
        index = cls._measure(_with_root_block(points), tuple(axes), tuple(by))
        while index.largest > 2 * BLOCK_SIZE:
            refined_index = index._refine(least)
            if refined_index.nb_blocks == index.nb_blocks:
                break
            index = refined_index
        return index

    @classmethod
    def _measure(
        cls, points: DataFrame, axes: tuple[str, ...], by: tuple[str, ...]
    ) -> BlockIndex:
        bbox_exprs = [
            f"{agg}(`{axis}`) AS _{agg}{i}"
            for i, axis in enumerate(axes)
            for agg in ("min", "max")
        ]
        blocks, metrics = materialize_with_metrics(
            points.groupBy(*by, "block").agg(
                *map(F.expr, ["count(*) AS _size", *bbox_exprs])
            ),
            nb_points=F.expr("coalesce(sum(_size), 0)"),
            nb_blocks=F.count("*"),
            largest=F.expr("coalesce(max(_size), 0)"),
        )
        return cls(points, axes, by, blocks, (), **metrics)

    def _refine(self, least: int) -> BlockIndex:
        """Add an index level, splitting each oversized block in one task from a bounded sample."""
        axes = self.axes
        key = [*self.by, "block"]
        block_size = BLOCK_SIZE

        def build_block_tree(sample: pa.Table) -> pa.Table:
            sample_rate = len(sample) / sample["_size"][0].as_py()
            min_leaf_size = min(least, 4 + math.ceil(8 * least * sample_rate))
            nodes, depth = _build_kd_tree(
                to_coordinate_matrix(sample, axes),
                block_size * sample_rate,
                min_leaf_size,
            )
            tree = (
                sample[:1]
                .select(key)
                .append_column("_cuts", pa.array([nodes], _KD_NODES_TYPE))
            )
            return tree.append_column("_depth", pa.array([depth]))

        level_idx = len(self.levels)
        oversized_blocks = self.blocks.filter(f"_size > {2 * block_size}").select(
            *key, "_size"
        )
        schema = StructType(
            [*oversized_blocks.drop("_size").schema, *StructType.fromDDL(_TREE_SCHEMA)]
        )
        trees, metrics = materialize_with_metrics(
            self._look_up(self.points, oversized_blocks, self.nb_blocks, level_idx)
            .filter(F.pmod(F.xxhash64(F.lit(level_idx), *axes), "_size") < SAMPLE_SIZE)
            .select(*key, "_size", *axes)
            .groupBy(*key)
            .applyInArrow(build_block_tree, schema.toNullable()),
            nb_trees=F.count("*"),
            depth=F.expr("coalesce(max(_depth), 0)"),
        )
        level = _IndexLevel(trees, **metrics)
        refined_index = self._measure(
            materialize(self._descend(self.points, level, level_idx)), axes, self.by
        )
        level = level._replace(
            blocks=refined_index.blocks, nb_blocks=refined_index.nb_blocks
        )
        return replace(refined_index, levels=(*self.levels, level))

    def _look_up(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        num_lookup_rows: int,
        level_idx: int,
        how: str = "inner",
    ) -> DataFrame:
        """Add the last column of ``lookup_df`` by block. A single root block needs no join."""
        if self.by or level_idx:
            return join_counted(
                df, lookup_df, num_lookup_rows, [*self.by, "block"], how=how
            )
        return df.withColumn(
            lookup_df.columns[-1], lookup_df.select(lookup_df.columns[-1]).scalar()
        )

    def _descend(self, df: DataFrame, level: _IndexLevel, number: int) -> DataFrame:
        """Reassign each row to the child block that contains it."""
        axis, threshold, left_child = (
            f"_cuts[_node].{field}" for field in _KDNode._fields
        )
        axis_cases = " ".join(
            f"WHEN {i} THEN `{name}`" for i, name in enumerate(self.axes)
        )
        offset_sql = f"(CASE {axis} {axis_cases} END - {threshold})"
        next_node_sql = f"if({axis} < 0, _node, if({offset_sql} < 0, {left_child}, {left_child} + 1))"
        iterations_sql = f"array_repeat(0, {level.depth})"
        leaf_sql = f"aggregate({iterations_sql}, 0, (_node, _) -> {next_node_sql})"
        return (
            self._look_up(
                df, level.trees.drop("_depth"), level.nb_trees, number, "left"
            )
            .selectExpr("*", f"{leaf_sql} AS _leaf")
            .withColumn(
                "block", F.expr(f"block * {FANOUT} + coalesce(_cuts[_leaf].next, 0)")
            )
            .select(*df.columns)
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column identifying the single block whose region contains each row."""
        df = _with_root_block(df)
        for level_idx, level in enumerate(self.levels):
            df = self._descend(df, level, level_idx)
        return df

    def within(self, df: DataFrame, radius: str, condition: str = "true") -> DataFrame:
        """Emit each row once per ``block`` whose bounding box is within the SQL ``radius``.

        The distance to the bounding box is added as ``_gap``. At each level, blocks that do not
        satisfy the SQL predicate ``condition`` are pruned.
        """
        axis_distances = (
            f"greatest(_min{i} - `{axis}`, `{axis}` - _max{i}, 0D)"
            for i, axis in enumerate(self.axes)
        )
        bbox_distance = F.expr(length(axis_distances))
        radius = f"{radius} + {ROUNDING_TOLERANCE}"
        df = _with_root_block(df).withColumn("_gap", F.lit(0.0))
        for level_idx, level in enumerate(self.levels):
            stat_cols = level.blocks.drop(*self.by, "block").columns
            child_struct = F.struct(F.col("block").alias("_child"), *stat_cols)
            children_by_parent = level.blocks.groupBy(
                *self.by, parent_block().alias("_parent")
            ).agg(F.collect_list(child_struct))
            children_by_parent = children_by_parent.toDF(*self.by, "block", "_children")
            df = (
                self._look_up(df, children_by_parent, level.nb_blocks, level_idx)
                .select(*df.columns, F.inline("_children"))
                .withColumns({"block": F.col("_child"), "_gap": bbox_distance})
                .filter(f"({condition}) AND _gap <= {radius}")
                .select(*df.columns)
            )
        return df

    def with_block_figure(self, name: str, expression: str) -> DataFrame:
        """Add a column to the points from a SQL expression over their block's size and bounds."""
        block_stats = self.blocks.selectExpr(
            *self.by, "block", f"{expression} AS {name}"
        )
        return self._look_up(self.points, block_stats, self.nb_blocks, len(self.levels))

    def with_least(self, **expressions: str) -> BlockIndex:
        """Return an index with the per-block minimum of each SQL expression at every level."""
        key, levels = [*self.by, "block"], []
        min_values = self.points.withColumns(
            {name: F.expr(e) for name, e in expressions.items()}
        )
        for level in reversed(self.levels):
            min_values = min_values.groupBy(*key).agg(
                *(F.min(name).alias(name) for name in expressions)
            )
            blocks = materialize(min_values.join(level.blocks, key))
            levels.insert(0, level._replace(blocks=blocks))
            min_values = blocks.withColumn("block", parent_block())
        return replace(self, levels=tuple(levels))

    def visit(
        self,
        queries: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
        groups_per_task: int = GROUPS_PER_TASK,
    ) -> DataFrame:
        """Cogroup distinct query rows with the indexed points by ``block`` and apply ``func``.

        A block with many queries is replicated, and its queries are salted with ``_copy``. Such
        skew is common: later customers are all more recent than the baseline, so they concentrate
        in its boundary blocks.
        """
        key = [*self.by, "block"]
        if self.levels:
            queries = materialize(queries)
        replica_counts, metrics = materialize_with_metrics(
            queries.groupBy(*key).agg(
                F.expr(f"ceil(count(*) / {VISITORS_PER_GROUP}) AS _copies")
            ),
            nb_blocks=F.count("*"),
            nb_groups=F.expr("coalesce(sum(_copies), 0)"),
        )
        num_partitions = task_count(
            queries.sparkSession, metrics["nb_groups"], groups_per_task
        )

        def group_with_salt(df: DataFrame, salt: Column) -> GroupedData:
            joined_df = self._look_up(
                df, replica_counts, metrics["nb_blocks"], len(self.levels)
            )
            salted_df = joined_df.withColumn("_copy", salt)
            # Assign new column IDs, since both sides of the cogroup may share the same lineage.
            salted_df = salted_df.toDF(*salted_df.columns)
            partition_id = block_partition_id(num_partitions, self.by, F.col("_copy"))
            return group_in_partitions(
                salted_df, num_partitions, partition_id, *key, "_copy"
            )

        grouped_queries = group_with_salt(
            queries, F.pmod(F.xxhash64(*queries.columns), "_copies")
        )
        grouped_points = group_with_salt(
            self.points, F.expr("explode(sequence(0L, _copies - 1))")
        )
        return grouped_queries.cogroup(grouped_points).applyInArrow(func, schema)
