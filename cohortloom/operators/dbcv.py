"""Density-based clustering validation, DBCV (Moulavi et al., SDM 2014).

A cluster's score measures how far its *separation* from other clusters exceeds its *sparseness*.
Both use mutual reachability distance on the internal nodes of the cluster's minimum spanning tree.

By definition, a point's core distance depends on every other point in its cluster. Points are
deduplicated, clusters are partitioned into blocks, and each task reduces a bounded set of blocks to
one sum per point. Only nearby points are compared pairwise; ``density_sums`` approximates distant
ones per bounding box, with an error well within the nine decimals retained. Only these sums need
all block pairs; spanning trees and separations search nearby blocks. ``estimate_dbcv`` scores a
sample instead.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.geometry import to_coordinate_matrix
from cohortloom.operators import dbcv_tiles as tiles
from cohortloom.operators.dbcv_tiles import Block
from cohortloom.operators.density_sums import add_density_sums, build_box_tree
from cohortloom.operators.joins import join_counted, join_lookup
from cohortloom.operators.reach_trees import as_block, build_spanning_trees
from cohortloom.operators.spatial import BlockIndex, group_in_partitions, parent_block
from cohortloom.operators.validity import (
    LABELING,
    with_labeling_key,
    with_overall_score,
)
from cohortloom.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    task_count,
)
from cohortloom.sources.schemas import NOISE

log = logging.getLogger(__name__)

BLOCKS_PER_BAND = 384
COSTLY_POINTS_THRESHOLD = 5_000_000
CELL_SIDES = [0.0, *(2 ** (step / 2) for step in range(-18, 11))]

_CLUSTER_KEY = [LABELING, "cluster"]


def _compute_density_sums(index: BlockIndex) -> DataFrame:
    """For each ``node``, sum ``copies * distance ** -d`` over its cluster.

    Each block is packed into one row, and a cluster's blocks are split into bands that keep
    sibling blocks together. Each pair of bands is processed as one group.
    """
    axes = index.axes

    def unpack_block(points: pa.ListScalar) -> Block:
        rows = pa.Table.from_struct_array(points.values)
        return Block(
            rows["node"].to_numpy(),
            to_coordinate_matrix(rows, axes),
            rows["copies"].to_numpy(),
        )

    def sum_band_pair(packed: pa.Table) -> pa.Table:
        order = np.argsort(packed["block"].to_numpy())
        band_ids, parent_ids = (packed[name].to_numpy() for name in ("band", "family"))
        band_rows = (
            order[band_ids[order] == band_id] for band_id in np.unique(band_ids)
        )
        nodes, boxes = zip(
            *(
                build_box_tree(
                    [unpack_block(packed["points"][n]) for n in rows], parent_ids[rows]
                )
                for rows in band_rows
            )
        )
        add_density_sums(boxes[0], boxes[-1])
        sums = [box.settle() for box in boxes]
        return pa.table(
            {"node": np.concatenate(nodes), "density": np.concatenate(sums)}
        )

    points = F.sort_array(F.collect_list(F.struct("node", "copies", *axes))).alias(
        "points"
    )
    cluster_window = Window.partitionBy(*_CLUSTER_KEY)
    num_bands_expr = f"greatest(least(nb, 8), ceil(nb / {BLOCKS_PER_BAND})) AS nb_bands"
    bands = (
        index.blocks.withColumn("nb", F.count("*").over(cluster_window))
        .withColumn("place", F.row_number().over(cluster_window.orderBy("block")) - 1)
        .selectExpr("*", num_bands_expr)
        .selectExpr(
            *_CLUSTER_KEY, "block", "nb_bands", "place * nb_bands div nb AS band"
        )
    )
    blocks = index.points.groupBy(*_CLUSTER_KEY, "block").agg(points)
    band_pairs = (
        blocks.join(
            broadcast_if_small(bands, index.nb_blocks), [*_CLUSTER_KEY, "block"]
        )
        .withColumn("family", parent_block())
        .selectExpr("*", "explode(sequence(0L, nb_bands - 1)) AS partner")
        .selectExpr(
            "*", "least(band, partner) AS lower", "greatest(band, partner) AS upper"
        )
    )
    group_id = F.hash(*_CLUSTER_KEY) + F.expr("upper * (upper + 1) div 2 + lower")
    num_partitions = task_count(
        band_pairs.sparkSession, index.nb_blocks, groups_per_task=16
    )
    grouped = group_in_partitions(
        band_pairs, num_partitions, group_id, *_CLUSTER_KEY, "lower", "upper"
    )
    partial_sums = grouped.applyInArrow(sum_band_pair, "node long, density double")
    return partial_sums.groupBy("node").agg(F.sum("density").alias("density"))


def _with_core_distances(index: BlockIndex, sizes: DataFrame) -> BlockIndex:
    """Add ``core``, the inverse d-th root of the mean of ``distance ** -d`` over the cluster."""
    core_expr = (
        f"if(density > 0, pow(density / (size - 1), -1D / {len(index.axes)}), 0)"
    )
    nodes = (
        join_counted(index.points, sizes, index.nb_blocks, _CLUSTER_KEY, "node")
        .join(_compute_density_sums(index), "node")
        .selectExpr(
            *_CLUSTER_KEY,
            "block",
            "node",
            *index.axes,
            f"rint({core_expr} * 1e9) / 1e9 AS core",
        )
    )
    return replace(index, points=materialize(nodes))


def _find_internal_nodes(index: BlockIndex, trees: DataFrame) -> DataFrame:
    """Return internal nodes with ``heaviest``, their maximum edge weight to another internal node.

    Internal nodes have degree above 1. If no edge in a tree joins two such nodes, all of that
    tree's nodes are used instead.
    """
    directed_edges = trees.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, other)", "weight"
    )
    internal_flags = (
        directed_edges.groupBy("other")
        .count()
        .selectExpr("other", "count > 1 AS branches")
    )
    max_weights = (
        directed_edges.join(internal_flags, "other")
        .groupBy("node")
        .agg(
            F.expr(
                "if(count(*) > 1, max(if(branches, weight, NULL)), NULL) AS inner_edge"
            ),
            F.expr("max(weight) AS any_edge"),
        )
    )
    nodes = materialize(index.points.drop("block").join(max_weights, "node", "left"))
    cluster_flags = nodes.groupBy(*_CLUSTER_KEY).agg(
        F.expr("count(inner_edge) > 0 AS has_spine")
    )
    return materialize(
        join_counted(nodes, cluster_flags, index.nb_blocks, _CLUSTER_KEY, "node")
        .filter("inner_edge IS NOT NULL OR NOT has_spine")
        .withColumn("heaviest", F.expr("coalesce(inner_edge, any_edge, 0)"))
    )


def _compute_separations(
    internal_nodes: DataFrame, axes: Sequence[str], num_bits: int
) -> DataFrame:
    """Compute the minimum reachability from each cluster's internal nodes to another cluster's.

    Distinct cluster IDs differ in at least one bit, so for each bit a node searches the nodes with
    the opposite value: first in the nearest block, then in blocks that could improve on that bound.
    """
    targets = internal_nodes.selectExpr(
        *_CLUSTER_KEY,
        "node",
        "core",
        *axes,
        f"explode(sequence(0, {num_bits - 1})) AS bit",
    ).withColumn("side", F.expr("int(getbit(cluster, bit))"))
    queries = targets.withColumn("side", 1 - F.col("side"))
    index = BlockIndex.build(targets, axes, [LABELING, "bit", "side"])
    schema = internal_nodes.selectExpr(*_CLUSTER_KEY, "core AS separation").schema

    def find_min_reachability(query_rows: pa.Table, block: pa.Table) -> pa.Table:
        a = as_block(query_rows, axes)
        b = as_block(block, axes)
        clusters = (rows["cluster"].to_numpy() for rows in (query_rows, block))
        indices, _, edges = tiles.find_min_weight_edges(a, b, *clusters)
        return (
            query_rows.select(_CLUSTER_KEY)
            .take(indices)
            .append_column("separation", [edges.weight])
        )

    def min_per_cluster(df: DataFrame) -> DataFrame:
        return df.groupBy(*_CLUSTER_KEY).agg(F.min("separation").alias("separation"))

    bounds = min_per_cluster(
        index.visit(index.locate(queries), find_min_reachability, schema)
    )
    if not index.levels:
        return bounds
    bounds, num_clusters = materialize_with_count(bounds)
    bounded_queries = join_counted(queries, bounds, num_clusters, _CLUSTER_KEY, "node")
    candidates = index.within(bounded_queries.filter("core < separation"), "separation")
    return min_per_cluster(
        index.visit(candidates, find_min_reachability, schema).unionByName(bounds)
    )


def _members(key: str) -> list[Column]:
    """Return the min key, max key and row count aggregates for a group of merged points."""
    return [
        F.min(key).alias("first"),
        F.max(key).alias("last"),
        F.count("*").alias("nb"),
    ]


def _score_clusters(
    weighted_points: DataFrame, all_points: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Compute cluster scores from ``weighted_points``. ``all_points`` includes noise."""
    # Duplicate points all attach to the same tree node as leaves, so two can represent any number.
    # Node IDs increase with the key, which breaks ties between edges.
    nodes, metrics = materialize_with_metrics(
        weighted_points.selectExpr(
            "*", "stack(2, first, double(nb), last, 0D) AS (key, copies)"
        )
        .filter("copies > 0 OR nb > 1")
        .orderBy(LABELING, "key")
        .select(
            *_CLUSTER_KEY,
            F.monotonically_increasing_id().alias("node"),
            "copies",
            *axes,
        ),
        highest=F.max("cluster"),
    )
    index = BlockIndex.build(nodes, axes, _CLUSTER_KEY)
    if index.nb_points > COSTLY_POINTS_THRESHOLD:
        log.warning(
            "Exact DBCV of %d points is slow; consider its estimate", index.nb_points
        )
    sizes = nodes.groupBy(*_CLUSTER_KEY).agg(
        F.sum("copies").alias("size"), F.expr("count_if(copies > 0) AS nb_sampled")
    )
    index = _with_core_distances(index, sizes)
    internal_nodes = _find_internal_nodes(index, build_spanning_trees(index))
    validity_expr = "(separation - sparseness) / greatest(separation, sparseness)"
    clusters = (
        all_points.groupBy(*_CLUSTER_KEY)
        .agg(F.count("*").alias("nb_customers"))
        .join(sizes.drop("size"), _CLUSTER_KEY, "left")
        .join(
            internal_nodes.groupBy(*_CLUSTER_KEY).agg(
                F.max("heaviest").alias("sparseness")
            ),
            _CLUSTER_KEY,
            "left",
        )
        .join(
            _compute_separations(
                internal_nodes, axes, (metrics["highest"] or 1).bit_length()
            ),
            _CLUSTER_KEY,
            "left",
        )
        .withColumn(
            "validity", F.expr(f"if(separation = sparseness, 0, {validity_expr})")
        )
    )
    return with_overall_score(clusters, "validity", "dbcv_score").filter(
        F.col("cluster") != NOISE
    )


def dbcv(
    labelled: DataFrame, key: str, axes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each cluster's size, sparseness, separation and validity, plus the overall score.

    ``labelled`` should be materialized. Noise has no output row but counts against the score. With
    a single cluster, separation, validity and the score are undefined and returned as null. Each
    ``by`` group is scored as a separate labeling.
    """
    all_points = with_labeling_key(labelled, by)
    weighted_points = (
        all_points.filter(F.col("cluster") != NOISE)
        .groupBy(*_CLUSTER_KEY, *axes)
        .agg(*_members(key))
    )
    return _score_clusters(weighted_points, all_points, axes).drop("nb_sampled")


def estimate_dbcv(
    labelled: DataFrame,
    key: str,
    axes: Sequence[str],
    sample_size: int,
    seed: int = 12,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate ``dbcv`` from a seeded sample of up to roughly ``sample_size`` points per cluster.

    The score depends on a cluster's sparse boundary, which uniform sampling would miss. Instead,
    each cluster is stratified by the finest grid with at most ``sample_size`` occupied cells, and
    one point is sampled per cell. Clusters with at most that many distinct points are scored
    exactly. ``nb_sampled`` reports the actual sample size.
    """
    all_points = with_labeling_key(labelled, by)
    clustered = all_points.filter(F.col("cluster") != NOISE)
    cell_hash = F.xxhash64(
        *(F.expr(f"if(_side = 0, `{a}`, rint(`{a}` / _side))") for a in axes)
    )
    min_cell_side = F.min(F.when(F.col("nb_cells") <= sample_size, F.col("_side")))
    grids = (
        clustered.withColumn("_side", F.explode(F.lit(CELL_SIDES)))
        .groupBy(*_CLUSTER_KEY, "_side")
        .agg(F.approx_count_distinct(cell_hash).alias("nb_cells"))
        .groupBy(*_CLUSTER_KEY)
        .agg(F.coalesce(min_cell_side, F.max("_side")).alias("_side"))
    )
    sampled_point = F.min(
        F.struct(F.xxhash64(key, F.lit(seed)).alias("_draw"), *axes)
    ).alias("drawn")
    gridded = join_lookup(clustered, grids, _CLUSTER_KEY, key)
    weighted_points = gridded.groupBy(*_CLUSTER_KEY, cell_hash).agg(
        sampled_point, *_members(key)
    )
    return _score_clusters(weighted_points.select("*", "drawn.*"), all_points, axes)
