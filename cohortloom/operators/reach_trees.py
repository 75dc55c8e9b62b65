"""Exact minimum spanning trees of clusters under mutual reachability, using Boruvka's algorithm.

Each point starts as its own component (``part``). Every pass merges each component along its
minimum-weight outgoing edge. A point first searches its own block and the cluster's ``NB_SCOUTS``
lowest-id nodes, which win all ties. That gives an upper bound for its component's edge. It then
searches only the blocks within this bound that contain another component. Every pass reduces the
component count by about half or more, and distant blocks are never compared.

Any outgoing edge is a valid bound, and low-weight edges connect points of low core distance. So
after the first pass, bounds are computed only from representatives (``is_delegate``): the
lowest-id nodes, and each component's densest point in each block.

A cluster that fits in one task needs no passes and gets an identical tree there. For a larger one,
a task takes the points whose core distance is below a threshold (``ceiling``). No edge below the
threshold touches any other point, so this gives the tree up to that weight, which connects the
dense regions and avoids most passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.functions.geometry import to_coordinate_matrix
from cohortloom.operators.dbcv_tiles import (
    Block,
    find_min_weight_edges,
    build_spanning_tree,
)
from cohortloom.operators.graph import connected_components
from cohortloom.operators.joins import join_counted
from cohortloom.operators.ordering import get_top_n_rows
from cohortloom.operators.spatial import (
    BlockIndex,
    group_in_partitions,
    block_partition_id,
)
from cohortloom.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    task_count,
)

NB_SCOUTS = 512
NODES_PER_TASK = 16_384

_EDGE_COLUMNS = ["weight", "src", "dst"]
_OUTGOING_EDGE_COLUMNS = ["part", *_EDGE_COLUMNS, "other_part"]
_OUTGOING_EDGE_SCHEMA = "part long, weight double, src long, dst long, other_part long"
_LOWER_TREE_SCHEMA = (
    "weight double, src long, dst long, is_large boolean, ceiling double"
)


def as_block(rows: pa.Table, axes: Sequence[str]) -> Block:
    """Convert the ``node``, ``core`` and axis columns to a ``Block`` of NumPy arrays."""
    return Block(
        rows["node"].to_numpy(),
        to_coordinate_matrix(rows, axes),
        rows["core"].to_numpy(),
    )


def _find_local_outgoing_edges(
    queries: pa.Table, targets: pa.Table, axes: Sequence[str]
) -> pa.Table:
    """Find each query component's minimum-weight edge to a target in another component, if any."""
    targets = targets.sort_by("node")
    query_components = queries["part"].to_numpy()
    target_components = targets["part"].to_numpy()
    query_idx, target_idx, edges = find_min_weight_edges(
        as_block(queries, axes),
        as_block(targets, axes),
        query_components,
        target_components,
    )
    return pa.table(
        [query_components[query_idx], *edges, target_components[target_idx]],
        _OUTGOING_EDGE_COLUMNS,
    )


def _select_min_weight_edges(edges: DataFrame) -> DataFrame:
    min_edges = edges.groupBy("part").agg(
        F.min(F.struct(*_OUTGOING_EDGE_COLUMNS[1:])).alias("best")
    )
    return min_edges.select("part", "best.*")


def _bounds(index: BlockIndex, blocks: DataFrame) -> DataFrame:
    """Find each component's minimum-weight outgoing edge to a lowest-id node or within a block.

    A component that contains all the lowest-id nodes and shares no block gets no bound. It is
    merged when another component connects to it.
    """
    axes, by = index.axes, list(index.by)

    def search_block(rows: pa.Table) -> pa.Table:
        return _find_local_outgoing_edges(rows.filter(rows["at_home"]), rows, axes)

    lowest_id_nodes = (
        index.points.filter("node <= last_scout").drop("block").join(blocks, by)
    )
    rows = index.points.withColumn("at_home", F.lit(True)).unionByName(
        lowest_id_nodes.withColumn("at_home", F.lit(False))
    )
    nb_partitions = task_count(rows.sparkSession, index.nb_blocks)
    grouped = group_in_partitions(
        rows, nb_partitions, block_partition_id(nb_partitions, by), *by, "block"
    )
    return _select_min_weight_edges(
        grouped.applyInArrow(search_block, _OUTGOING_EDGE_SCHEMA)
    )


def _find_global_outgoing_edges(
    index: BlockIndex, blocks: DataFrame, is_first: bool
) -> tuple[DataFrame, int]:
    """Find the minimum-weight outgoing edge of each component that has a bound.

    Return the materialized edges and their count.
    """
    axes = index.axes
    representatives = replace(index, points=index.points.filter("is_delegate"))
    bounds, metrics = materialize_with_metrics(
        _bounds(representatives, blocks), nb=F.count("*"), heaviest=F.max("weight")
    )
    eligible_points = index.points.filter(F.col("core") <= metrics["heaviest"])

    def search_block(queries: pa.Table, targets: pa.Table) -> pa.Table:
        return _find_local_outgoing_edges(queries, targets, axes)

    # Prune points that cannot improve the bound. A point's best possible edge has its core
    # distance as the weight and leads to the lowest node id it has not checked yet.
    first_unchecked_id = "if(is_delegate, last_scout + 1, -1)"
    best_src = f"least(node, {first_unchecked_id})"
    best_dst = f"greatest(node, {first_unchecked_id})"
    candidates = join_counted(
        eligible_points, bounds, metrics["nb"], ["part"], "node"
    ).filter(
        f"core < weight OR core = weight AND ({best_src} < src OR {best_src} = src AND {best_dst} < dst)"
    )
    probes = representatives.with_least(
        _core="core", _part="part", _minus_part="-part"
    ).within(
        candidates.selectExpr(
            *index.by, *axes, "node", "core", "part", "weight", "block AS home"
        ),
        "weight",
        "_core <= weight AND (_part != part OR -_minus_part != part)",
    )
    if is_first:
        probes = probes.filter("block != home")
    targets = replace(
        index,
        points=eligible_points.select(
            *index.by, "block", *axes, "node", "core", "part"
        ),
    )
    queries = probes.drop("weight", "home", "_gap")
    edges = targets.visit(
        queries, search_block, StructType.fromDDL(_OUTGOING_EDGE_SCHEMA)
    )
    return materialize(_select_min_weight_edges(edges.union(bounds))), metrics["nb"]


def _with_representatives(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flag representatives, which cover each component in a block and its minimum core distance."""
    rank = F.row_number().over(
        Window.partitionBy(*by, "block", "part").orderBy("core", "node")
    )
    return points.withColumn("is_delegate", (rank == 1) | F.expr("node <= last_scout"))


def _run_boruvka_passes(
    index: BlockIndex, blocks: DataFrame, known: DataFrame
) -> list[DataFrame]:
    """Return the edges each pass adds to ``known``. Every point starts as its own component."""
    pass_edges, by = [], list(index.by)
    while True:
        edges, nb_edges = _find_global_outgoing_edges(
            index, blocks, is_first=not pass_edges
        )
        pass_edges.append(edges.select(*_EDGE_COLUMNS))
        links = edges.select("part", "other_part")
        links = (
            links.union(known.select("src", "dst")) if len(pass_edges) == 1 else links
        )
        components = connected_components(links).toDF("part", "merged")
        points = join_counted(
            index.points, components, 2 * nb_edges, ["part"], "node", "left"
        )
        points = points.withColumn("part", F.coalesce("merged", "part")).drop("merged")
        points = materialize(
            _with_representatives(points, by) if len(pass_edges) == 1 else points
        )
        is_disconnected = (F.min("part") < F.max("part")).alias("is_split")
        disconnected, nb_disconnected = materialize_with_count(
            points.groupBy(by).agg(is_disconnected).filter("is_split")
        )
        if not nb_disconnected:
            return pass_edges
        index = replace(
            index,
            points=join_counted(
                points, disconnected.select(by), nb_disconnected, by, "node"
            ),
        )


def build_spanning_trees(index: BlockIndex) -> DataFrame:
    """Build the minimum spanning tree of each group in ``index``.

    Edges are returned as ``weight, src, dst``, with ties broken in that order. The indexed points
    must be materialized and have a ``node`` id and a ``core`` distance.
    """
    axes, by = index.axes, list(index.by)
    sizes = index.blocks.groupBy(*by).agg(
        (F.sum("_size") > NODES_PER_TASK).alias("is_large")
    )
    lowest_id_nodes = get_top_n_rows(
        index.points.select(*by, "node"), ["node"], NB_SCOUTS, by
    )
    # About NODES_PER_TASK points fall below the threshold. Its value does not affect the tree.
    sample = index.points.filter(
        F.pmod(F.xxhash64("node"), F.lit(NODES_PER_TASK)) < NB_SCOUTS
    )
    densest = get_top_n_rows(sample.select(*by, "core"), ["core"], NB_SCOUTS, by)
    clusters, metrics = materialize_with_metrics(
        sizes.join(
            lowest_id_nodes.groupBy(*by).agg(F.max("node").alias("last_scout")), by
        ).join(densest.groupBy(*by).agg(F.max("core").alias("ceiling")), by, "left"),
        nb_clusters=F.count("*"),
        nb_large=F.count_if("is_large"),
    )
    join_clusters = partial(
        join_counted, lookup=clusters, nb_rows=metrics["nb_clusters"], on=by
    )
    points = join_clusters(index.points)
    schema = StructType.fromDDL(_LOWER_TREE_SCHEMA)

    def build_local_tree(rows: pa.Table) -> pa.Table:
        edges = build_spanning_tree(as_block(rows.sort_by("node"), axes))
        return pa.table(
            [*edges, rows["is_large"][1:], rows["ceiling"][1:]], schema.names
        )

    nb_tasks = task_count(points.sparkSession, index.nb_blocks)
    local_groups = (
        points.filter("NOT is_large OR core < ceiling")
        .repartition(nb_tasks, *by)
        .groupBy(*by)
    )
    known = local_groups.applyInArrow(build_local_tree, schema)
    known = materialize(known.filter("NOT is_large OR weight < ceiling"))
    if not metrics["nb_large"]:
        return known.select(*_EDGE_COLUMNS)
    large_cluster_points = points.filter("is_large").selectExpr(
        "*", "node AS part", "true AS is_delegate"
    )
    large_cluster_index = replace(
        index, points=large_cluster_points.drop("is_large", "ceiling")
    )
    pass_edges = _run_boruvka_passes(
        large_cluster_index, index.blocks.select(*by, "block"), known.filter("is_large")
    )
    return materialize(
        reduce(DataFrame.union, pass_edges, known.select(*_EDGE_COLUMNS)).distinct()
    )
