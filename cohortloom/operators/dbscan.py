"""Exact grid-based DBSCAN that avoids enumerating all pairs of neighboring points.

The space is partitioned into cells whose diagonal is the radius, so all points in a cell are
neighbors (Gan and Tao, SIGMOD 2015). A cell with at least ``min_samples`` points is *dense*: all
its points are core, and it is treated as a single *unit*. Each point in any other cell is a
*singleton* unit. Every unit has a bounded number of nearby units, and the unit count grows with the
occupied volume rather than the row count. Individual points are compared only when the bounding
box test for two units is inconclusive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.geometry import (
    ROUNDING_TOLERANCE,
    distance,
    double,
    length,
    axis_column_names,
)
from cohortloom.operators.graph import connected_components
from cohortloom.operators.joins import join_counted, salted_join
from cohortloom.operators.neighbors import find_nearest_neighbors
from cohortloom.operators.ordering import with_rank
from cohortloom.operators.spatial import BlockIndex
from cohortloom.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from cohortloom.sources.schemas import NOISE

# Maximum number of point comparisons for resolving candidate dense cell pairs with a direct join.
DIRECT_COMPARISONS = 5_000_000


@dataclass(frozen=True)
class _Grid:
    """Grid state: ``members`` holds input rows with their ``_unit``, ``units`` one row per unit."""

    members: DataFrame
    units: DataFrame
    nb_units: int
    axes: Sequence[str]
    by: Sequence[str]


def _cell_side_sql(axes: Sequence[str]) -> str:
    return f"((_eps - {ROUNDING_TOLERANCE}) / {double(math.sqrt(len(axes)))})"


def _build_grid(
    points: DataFrame,
    key: str,
    axes: Sequence[str],
    by: Sequence[str],
    min_samples: int,
) -> _Grid:
    """Group points into units with a weight, bounding box, and first point's key and position.

    Dense cells get even unit IDs and singletons get odd ones.
    """
    cell_cols = axis_column_names("_cell", axes)
    gridded = points.selectExpr(
        "*",
        *(
            f"rint(`{axis}` / {_cell_side_sql(axes)}) AS {name}"
            for axis, name in zip(axes, cell_cols)
        ),
    )
    position_exprs = [f"`{axis}` AS at{n}" for n, axis in enumerate(axes)]
    point_struct = f"struct(`{key}` AS first_key, {', '.join(position_exprs)})"
    bbox_aggs = {
        f"{agg}{n}": (agg, axis)
        for n, axis in enumerate(axes)
        for agg in ("min", "max")
    }
    dense_cells, num_dense = materialize_with_count(
        gridded.groupBy(*by, "_eps", *cell_cols)
        .agg(
            F.expr("count(*) AS weight"),
            F.expr(f"min({point_struct}) AS first"),
            *(
                F.expr(f"{agg}(`{axis}`) AS {name}")
                for name, (agg, axis) in bbox_aggs.items()
            ),
        )
        .filter(f"weight >= {min_samples}")
        .selectExpr("*", "2 * monotonically_increasing_id() AS _unit")
    )
    cell_lookup = dense_cells.select(*by, *cell_cols, "_unit")
    joined = join_counted(
        gridded, cell_lookup, num_dense, [*by, *cell_cols], key, "left"
    )
    unit_id = F.expr("coalesce(_unit, 2 * monotonically_increasing_id() + 1) AS _unit")
    members, metrics = materialize_with_metrics(
        joined.select(*points.columns, unit_id),
        nb_lone=F.expr("count_if(_unit % 2 = 1)"),
    )
    singletons = members.filter("_unit % 2 = 1").selectExpr(
        *by,
        "_eps",
        "_unit",
        "1L AS weight",
        f"{point_struct} AS first",
        *(f"`{axis}` AS {name}" for name, (_, axis) in bbox_aggs.items()),
    )
    units = singletons.unionByName(dense_cells.drop(*cell_cols)).selectExpr(
        *by, "_eps", "_unit", "_unit % 2 = 0 AS dense", "weight", "first.*", *bbox_aggs
    )
    return _Grid(members, units, num_dense + metrics["nb_lone"], axes, by)


def _find_nearby_units(grid: _Grid) -> DataFrame:
    """Find unit pairs whose bounding boxes are within ``eps``, including self-pairs.

    A singleton is paired with every nearby unit; each pair of dense cells appears once. ``sure``
    means their first points are within ``eps``, and ``whole`` means all their points are. Each unit
    is assigned to one tile of a coarser grid, and the join probes the tiles that overlap its
    neighborhood: three per axis.
    """
    dimensions = range(len(grid.axes))
    tile_cols = axis_column_names("_tile", grid.axes)
    units = grid.units.withColumn(
        "_width", F.expr(f"1.01 * (_eps + {_cell_side_sql(grid.axes)})")
    )
    tiled_units = units.selectExpr(
        "*", *(f"rint(min{n} / _width) AS {tile_cols[n]}" for n in dimensions)
    )
    probes = units
    for n in dimensions:
        first = f"rint(min{n} / _width - 1)"
        last = f"rint((max{n} + 1.005 * _eps) / _width)"
        probes = probes.selectExpr(
            "*", f"explode(sequence(0, int({last} - {first}))) AS {tile_cols[n]}"
        )
        probes = probes.withColumn(tile_cols[n], F.expr(f"{first} + {tile_cols[n]}"))
    min_dist = length(
        f"greatest(a.min{n} - b.max{n}, b.min{n} - a.max{n}, 0D)" for n in dimensions
    )
    max_dist = length(
        f"greatest(a.max{n} - b.min{n}, b.max{n} - a.min{n})" for n in dimensions
    )
    return (
        probes.alias("a")
        .join(
            broadcast_if_small(tiled_units, grid.nb_units).alias("b"),
            [*grid.by, *tile_cols],
        )
        .filter(
            f"(NOT a.dense OR (b.dense AND a._unit <= b._unit)) AND {min_dist} <= a._eps"
        )
        .selectExpr(
            "a._unit AS src",
            "b._unit AS dst",
            "a._eps",
            "a.dense",
            "double(a.weight) * b.weight AS nb_pairs",
            f"{distance(axis_column_names('a.at', tile_cols), axis_column_names('b.at', tile_cols))} <= a._eps AS sure",
            f"{max_dist} <= a._eps AS whole",
        )
    )


def _comparisons(grid: _Grid, pairs: DataFrame) -> DataFrame:
    """Expand unit pairs into point pairs, collapsing duplicate points into counts."""
    point_counts = grid.members.groupBy("_unit", *grid.axes).count()
    src_points = point_counts.toDF(
        "src", *axis_column_names("here", grid.axes), "copies_here"
    )
    dst_points = point_counts.toDF(
        "dst", *axis_column_names("there", grid.axes), "copies_there"
    )
    dst_keys = grid.members.select(F.col("_unit").alias("dst"))
    return salted_join(
        dst_points, pairs.join(src_points, "src"), ["dst"], keys_from=dst_keys
    )


def _count_close_pairs(grid: _Grid, pairs: DataFrame) -> DataFrame:
    """Count point pairs within ``eps`` as ``nb_pairs``, dropping unit pairs that have none."""
    return (
        _comparisons(grid, pairs)
        .filter(
            f"{distance(axis_column_names('here', grid.axes), axis_column_names('there', grid.axes))} <= _eps"
        )
        .groupBy("src", "dst", "dense")
        .agg(F.expr("sum(double(copies_here) * copies_there) AS nb_pairs"))
    )


def _search_close_pairs(grid: _Grid, pairs: DataFrame) -> DataFrame:
    """Find unit pairs with points within ``eps`` using a nearest-neighbor search of ``dst``."""
    unit_ids = pairs.select(F.explode(F.array("src", "dst")).alias("_unit"))
    distinct_points = materialize(
        grid.members.select("_unit", *grid.axes)
        .distinct()
        .join(unit_ids, "_unit", "left_semi")
    )
    targets = distinct_points.withColumnRenamed("_unit", "dst")
    queries = materialize(
        distinct_points.withColumnRenamed("_unit", "src").join(pairs, "src")
    )
    matches = find_nearest_neighbors(
        BlockIndex.build(targets, grid.axes, ["dst"]), queries, 1, grid.axes[:1]
    )
    return (
        matches.filter("get(neighbors, 0).dist <= _eps").select("src", "dst").distinct()
    )


def _find_core_components(
    grid: _Grid, edges: DataFrame, candidates: DataFrame, cost: float
) -> DataFrame:
    """Resolve candidate pairs of dense cells and return the connected components of core units.

    Most candidates can be skipped because the two cells are already transitively connected.
    """
    if cost > DIRECT_COMPARISONS:
        components = materialize(connected_components(edges))
        candidates, metrics = materialize_with_metrics(
            candidates.join(components.toDF("src", "src_part"), "src")
            .join(components.toDF("dst", "dst_part"), "dst")
            .filter("src_part != dst_part"),
            cost=F.sum("nb_pairs"),
        )
        cost = metrics["cost"]
        if not cost:
            return components
    resolve_pairs = (
        _count_close_pairs if cost <= DIRECT_COMPARISONS else _search_close_pairs
    )
    return connected_components(
        edges.union(resolve_pairs(grid, candidates).select("src", "dst"))
    )


def number_clusters(
    members: DataFrame, key: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Map each distinct ``label`` to a zero-based ``cluster`` ID, ordered by minimum key."""
    min_keys = members.groupBy(*by, label).agg(F.min(key).alias(key))
    return with_rank(min_keys, [key], by=by).selectExpr(label, "rank_no - 1 AS cluster")


def dbscan(
    points: DataFrame,
    key: str,
    axes: Sequence[str],
    eps: float | str,
    min_samples: int = 5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run DBSCAN on materialized ``points``, adding ``cluster`` and ``is_core`` columns.

    A point is core if at least ``min_samples`` points, including itself, lie within ``eps``.
    Clusters are the connected components of core points, numbered from 0 by minimum core key.
    Other points get the lowest cluster ID with a core point within ``eps``, or are marked as noise.

    Each ``by`` group is clustered independently, and ``eps`` may name one of those columns.
    """
    if not isinstance(eps, str) and not 1e-6 <= eps < math.inf:
        raise ValueError(f"The radius must be finite and at least 1e-6, not {eps}")
    radius = F.col(eps) if isinstance(eps, str) else F.lit(float(eps))
    grid = _build_grid(points.withColumn("_eps", radius), key, axes, by, min_samples)
    pairs, metrics = materialize_with_metrics(
        _find_nearby_units(grid),
        cost=F.expr("coalesce(sum(if(dense AND NOT sure, nb_pairs, 0)), 0)"),
    )
    # Each point has a bounded number of nearby singletons, so these comparisons take linear time.
    partial_matches = _count_close_pairs(grid, pairs.filter("NOT dense AND NOT whole"))
    known_matches = pairs.filter("if(dense, sure, whole)").select(
        *partial_matches.columns
    )
    is_core = F.col("dense") | (
        F.sum("nb_pairs").over(Window.partitionBy("src")) >= min_samples
    )
    adjacency = materialize(
        known_matches.union(partial_matches).select(
            "src", "dst", is_core.alias("is_core")
        )
    )

    core_units = adjacency.filter("is_core AND src = dst").select("dst")
    # Singleton pairs appear in both directions, and only one is needed.
    edges = adjacency.filter("is_core AND (dst % 2 = 0 OR src <= dst)")
    edges = edges.join(core_units, "dst", "left_semi").select("src", "dst")
    components = _find_core_components(
        grid, edges, pairs.filter("dense AND NOT sure"), metrics["cost"]
    )
    cores = materialize(
        components.toDF("dst", "component").join(
            grid.units.selectExpr("_unit AS dst", "first_key", *by), "dst"
        )
    )
    clusters = number_clusters(cores, "first_key", "component", by)
    labels, num_labels = materialize_with_count(
        adjacency.filter("src = dst OR NOT is_core")
        .join(join_counted(cores, clusters, grid.nb_units, ["component"], "dst"), "dst")
        .groupBy(F.col("src").alias("_unit"), "is_core")
        .agg(F.min("cluster").alias("cluster"))
    )
    return (
        join_counted(grid.members, labels, num_labels, ["_unit"], key, "left")
        .select(*points.columns, "cluster", "is_core")
        .fillna({"cluster": NOISE, "is_core": False})
    )


def dbscan_at_radii(
    points: DataFrame,
    key: str,
    axes: Sequence[str],
    radii: Sequence[float],
    min_samples: int = 5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run ``dbscan`` for multiple radii at once, returning one row per point and ``eps``."""
    if min(radii) < 1e-6:
        raise ValueError(f"Every radius must be at least 1e-6, not {min(radii)}")
    exploded = points.withColumn(
        "eps", F.explode(F.lit(sorted({float(r) for r in radii})))
    )
    return dbscan(exploded, key, axes, "eps", min_samples, [*by, "eps"])


def single_linkage(
    points: DataFrame, key: str, axes: Sequence[str], threshold: float
) -> DataFrame:
    """Compute single-linkage clusters cut at ``threshold``, i.e. DBSCAN with ``min_samples=1``."""
    return dbscan(points, key, axes, threshold, min_samples=1).drop("is_core")


def index_core_points(labelled: DataFrame, axes: Sequence[str]) -> BlockIndex:
    """Index the distinct core points of a ``dbscan`` result for use by ``assign``."""
    core_points = labelled.filter("is_core").select(*axes, "cluster").distinct()
    return BlockIndex.build(materialize(core_points), axes)


def assign(core_index: BlockIndex, points: DataFrame, eps: float) -> DataFrame:
    """Add the ``cluster`` and ``dist`` of the nearest core point within ``eps``; noise if none."""
    nearest = F.get("neighbors", 0)
    return find_nearest_neighbors(
        core_index, points, 1, ["cluster"], within=eps
    ).select(
        *points.columns,
        F.coalesce(nearest["cluster"], F.lit(NOISE)).alias("cluster"),
        nearest["dist"].alias("dist"),
    )
