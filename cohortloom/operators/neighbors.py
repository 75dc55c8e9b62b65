"""Exact and single-pass approximate nearest-neighbour joins over a block index."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cohortloom.functions.geometry import (
    ROUNDING_TOLERANCE,
    to_coordinate_matrix,
    pairwise_distances,
    double,
)
from cohortloom.operators.ordering import get_top_n_rows
from cohortloom.operators.spatial import BlockIndex, group_in_partitions
from cohortloom.runtime import (
    GROUPS_PER_TASK,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    task_count,
)

# Halo points are ranked in hash buckets, since Spark only pushes a window limit below the shuffle
# for limits of up to 1,000.
HALO_SHARES = 4
POINTS_PER_SHARE = 1000
# Maximum number of blocks a query group fetches points from. Above this, the queries are shuffled
# to the blocks instead.
BLOCKS_PER_GROUP = 96
# Limit the groups per task when returning neighbour lists, so the keys fit one Parquet dictionary.
# Otherwise Parquet falls back to plain encoding and repeats each key in every list containing it.
LISTED_GROUPS_PER_TASK = 12

_QUERIES_PER_TILE = 64
_FLOAT_SLACK = 1 + 1e-12


class BatchTransform(NamedTuple):
    """A ``function`` that maps any batch of queries and their ``neighbors`` to rows of ``schema``."""

    function: Callable[[pa.RecordBatch], pa.RecordBatch]
    schema: StructType


def _apply_batch_transform(
    lists: DataFrame, digest: BatchTransform | None
) -> DataFrame:
    if digest is None:
        return lists
    return lists.mapInArrow(
        lambda batches: map(digest.function, batches), digest.schema
    )


def _min_excess_sq_distance(
    points: np.ndarray, projections: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each point's excess squared distance to any of the queries.

    The excess is the squared query-to-point distance minus the squared distance from the query to
    its projection onto the points' bounding box. All three arrays have one row per axis.
    """
    gaps = points - points.clip(
        projections.min(axis=1)[:, None], projections.max(axis=1)[:, None]
    )
    np.abs(gaps, out=gaps)
    return (gaps * (gaps + 2 * offsets.min(axis=1)[:, None])).sum(axis=0)


def _iter_tiles(
    queries: np.ndarray, points: np.ndarray, k: int, radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, candidate point indices and distances for each tile of nearby queries.

    Each query is projected onto the points' bounding box. The distance to the box is common to all
    points, so pruning uses only the remainder of the radius. This keeps the candidate set small for
    queries far outside the box, whose radii differ by more than the spacing between points.
    """
    if not len(queries) or not len(points):
        return
    coords = np.ascontiguousarray(points.T)
    projections = queries.T.clip(
        coords.min(axis=1)[:, None], coords.max(axis=1)[:, None]
    )
    offsets = np.abs(queries.T - projections)
    sq_dist_to_box = np.square(offsets).sum(axis=0)

    def compute_max_excess(rows: np.ndarray, search_radii: np.ndarray) -> float:
        return (
            np.square(search_radii * _FLOAT_SLACK + ROUNDING_TOLERANCE)
            - sq_dist_to_box[rows]
        ).max()

    stack = [(np.arange(len(queries)), np.arange(len(points)))]
    while stack:
        rows, candidates = stack.pop()
        tile = queries[rows]
        max_excess = compute_max_excess(rows, radii[rows])
        excess = _min_excess_sq_distance(
            coords.take(candidates, 1), projections.take(rows, 1), offsets.take(rows, 1)
        )
        if len(rows) > _QUERIES_PER_TILE:
            order = np.argsort(tile[:, np.ptp(tile, axis=0).argmax()])
            candidates = candidates[~(excess > max_excess)]
            stack += [(half, candidates) for half in np.array_split(rows[order], 2)]
            continue
        nb_probes = 2 * k + len(rows)
        if np.count_nonzero(excess <= max_excess) > 3 * nb_probes:
            probe_dist = pairwise_distances(
                tile, points[candidates[np.argpartition(excess, nb_probes)[:nb_probes]]]
            )
            max_excess = compute_max_excess(
                rows, _kth_distance(probe_dist, k, radii[rows])
            )
        candidates = candidates[~(excess > max_excess)]
        yield rows, candidates, pairwise_distances(tile, points[candidates])


def _kth_distance(dist: np.ndarray, k: int, radii: np.ndarray) -> np.ndarray:
    """Return each row's ``k``-th smallest distance, capped at its radius.

    With fewer than ``k`` candidates, return the radii unchanged.
    """
    if dist.shape[1] < k:
        return radii
    return np.minimum(radii, np.partition(dist, k - 1, axis=1)[:, k - 1])


def find_nearest_local(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    radii: np.ndarray | float = math.inf,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest points within its radius, breaking ties by lowest index.

    Returns the neighbour count per query, then the flattened indices and distances, nearest first.
    """
    radii = np.broadcast_to(radii, len(queries))
    indices = np.zeros((len(queries), k), int)
    distances = np.full((len(queries), k), math.inf)
    for rows, candidates, dist in _iter_tiles(queries, points, k, radii):
        query_idx, point_idx = np.nonzero(
            dist <= _kth_distance(dist, k, radii[rows])[:, None]
        )
        counts = np.bincount(query_idx, minlength=len(rows))
        is_filled = np.arange(max(k, counts.max())) < counts[:, None]
        tile_indices = np.zeros(is_filled.shape, int)
        tile_distances = np.full(is_filled.shape, math.inf)
        tile_indices[is_filled], tile_distances[is_filled] = (
            candidates[point_idx],
            dist[query_idx, point_idx],
        )
        top_k = (
            np.arange(len(rows))[:, None],
            np.argsort(tile_distances, axis=1, kind="stable")[:, :k],
        )
        indices[rows], distances[rows] = tile_indices[top_k], tile_distances[top_k]
    is_found = distances < math.inf
    return is_found.sum(axis=1), indices[is_found], distances[is_found]


def _neighbor_schema(index: BlockIndex, payload: Sequence[str]) -> StructType:
    return index.points.select(F.lit(0.0).alias("dist"), *payload).schema.toNullable()


def _build_neighbor_arrays(
    queries: pa.Table,
    candidates: pa.Table,
    axes: Sequence[str],
    k: int,
    fields: Sequence[str],
) -> pa.ListArray:
    """Return each query's nearest candidates within its ``_radius``, as (distance, payload) structs."""
    candidates = candidates.sort_by([(name, "ascending") for name in fields[1:]])
    counts, rows, dist = find_nearest_local(
        to_coordinate_matrix(queries, axes),
        to_coordinate_matrix(candidates, axes),
        k,
        queries["_radius"].to_numpy(),
    )
    columns = [
        pa.array(dist),
        *(candidates[name].take(rows).combine_chunks() for name in fields[1:]),
    ]
    entries = pa.StructArray.from_arrays(columns, fields)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), entries)


def _search_blocks(
    index: BlockIndex,
    queries: DataFrame,
    passthrough_cols: Sequence[str],
    k: int,
    neighbor_schema: StructType,
    groups_per_task: int = GROUPS_PER_TASK,
) -> DataFrame:
    """Return each query's ``passthrough_cols`` and its ``neighbors`` in its assigned block."""
    axes, fields = index.axes, neighbor_schema.names

    def search(query_batch: pa.Table, block: pa.Table) -> pa.Table:
        neighbors = _build_neighbor_arrays(query_batch, block, axes, k, fields)
        return query_batch.select(passthrough_cols).append_column(
            "neighbors", neighbors
        )

    schema = StructType([queries.schema[name] for name in passthrough_cols]).add(
        "neighbors", ArrayType(neighbor_schema)
    )
    return index.visit(queries, search, schema, groups_per_task)


def _tighten_search_radius(index: BlockIndex, queries: DataFrame, k: int) -> DataFrame:
    """Shrink each query's ``_radius`` to the ``k``-th distance in its own block (``_home``).

    Queries with the same ``_home`` and salt (``_turn``) form a group of bounded size.
    """
    axes = index.axes
    passthrough_cols = queries.drop("block", "_radius").columns
    added_fields = StructType.fromDDL("_home long, _turn long, _radius double")
    schema = StructType([*queries.select(passthrough_cols).schema, *added_fields])

    def tighten_radii(query_batch: pa.Table, block: pa.Table) -> pa.Table:
        radii = query_batch["_radius"].to_numpy().copy()
        for rows, _, dist in _iter_tiles(
            to_coordinate_matrix(query_batch, axes),
            to_coordinate_matrix(block, axes),
            k,
            radii,
        ):
            radii[rows] = _kth_distance(dist, k, radii[rows])
        return pa.table(
            [*query_batch.select([*passthrough_cols, "block", "_copy"]).columns, radii],
            schema.names,
        )

    return index.visit(queries, tighten_radii, schema)


def _build_block_requests(
    index: BlockIndex, queries: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return the bounding box to search for each query group and each ``block`` within range."""
    radius_sql = f"(_radius + {ROUNDING_TOLERANCE})"
    bounds = [
        f"min(`{axis}` - {radius_sql}) AS _from{n}" for n, axis in enumerate(index.axes)
    ]
    bounds += [
        f"max(`{axis}` + {radius_sql}) AS _to{n}" for n, axis in enumerate(index.axes)
    ]
    return (
        index.within(queries.select(*group, "_radius", *index.axes), "_radius")
        .groupBy(*group, "block")
        .agg(*map(F.expr, bounds))
        .withColumn("_nb_blocks", F.count("*").over(Window.partitionBy(*group)))
    )


def _search_by_shuffling_points(
    index: BlockIndex,
    queries: DataFrame,
    requests: DataFrame,
    nb_groups: int,
    k: int,
    neighbor_schema: StructType,
    digest: BatchTransform | None,
) -> DataFrame:
    """Shuffle the requested points to each query group and compute its ``neighbors`` locally."""
    axes = index.axes
    fields = neighbor_schema.names
    group_keys = [*index.by, "_home", "_turn"]
    query_schema = queries.drop("_home", "_turn", "_radius").schema

    def search(query_batch: pa.Table, candidates: pa.Table) -> pa.Table:
        neighbors = _build_neighbor_arrays(query_batch, candidates, axes, k, fields)
        result = query_batch.select(query_schema.names).append_column(
            "neighbors", neighbors
        )
        if digest is None:
            return result
        return pa.Table.from_batches(
            map(digest.function, result.combine_chunks().to_batches())
        )

    points = (
        index.points.join(requests, [*index.by, "block"])
        .filter(
            " AND ".join(
                f"`{a}` BETWEEN _from{n} AND _to{n}" for n, a in enumerate(axes)
            )
        )
        .select(*dict.fromkeys([*group_keys, *axes, *fields[1:]]))
    )
    groups_per_task = GROUPS_PER_TASK if digest else LISTED_GROUPS_PER_TASK
    nb_tasks = task_count(queries.sparkSession, nb_groups, groups_per_task)
    partition_key = F.hash(*index.by, "_home") + F.col("_turn")
    grouped_queries, grouped_points = (
        group_in_partitions(df, nb_tasks, partition_key, *group_keys)
        for df in (queries, points)
    )
    schema = (
        digest.schema
        if digest
        else StructType([*query_schema]).add("neighbors", ArrayType(neighbor_schema))
    )
    return grouped_queries.cogroup(grouped_points).applyInArrow(search, schema)


def _search_by_shuffling_queries(
    index: BlockIndex, queries: DataFrame, k: int, neighbor_schema: StructType
) -> DataFrame:
    """Shuffle each query to the blocks within its radius and merge the per-block ``neighbors``."""
    queries_with_id = materialize(
        queries.withColumn("_query", F.monotonically_increasing_id())
    )
    block_queries = index.within(
        queries_with_id.select("_query", "_radius", *index.by, *index.axes), "_radius"
    )
    candidates = _search_blocks(
        index, block_queries, ["_query"], k, neighbor_schema
    ).select("_query", F.inline("neighbors"))
    neighbor_lists = (
        get_top_n_rows(candidates, neighbor_schema.names, k, ["_query"])
        .groupBy("_query")
        .agg(
            F.sort_array(F.collect_list(F.struct(*neighbor_schema.names))).alias(
                "neighbors"
            )
        )
    )
    return queries_with_id.join(neighbor_lists, "_query", "left").select(
        *queries.drop("_home", "_turn", "_radius").columns,
        F.coalesce("neighbors", F.array().cast(ArrayType(neighbor_schema))).alias(
            "neighbors"
        ),
    )


def find_nearest_neighbors(
    index: BlockIndex,
    queries: DataFrame,
    k: int,
    payload: Sequence[str],
    within: float = math.inf,
    digest: BatchTransform | None = None,
) -> DataFrame:
    """Add ``neighbors``: each distinct query's ``k`` nearest indexed points, up to distance ``within``.

    Each neighbour is a struct of ``dist`` and the point's ``payload`` columns. Neighbours are sorted
    by those fields, so the payload breaks ties. The k-th distance in a query's own block bounds its
    search radius. Points within that radius are shuffled to the queries, so each list is built once
    and is neither materialized nor shuffled. Queries are shuffled to the points only when their
    group would need too many blocks.

    If a ``digest`` transform is given, its output is returned instead. It runs in the task that
    builds the lists, which avoids a serialization round trip between Python and Spark.
    """
    neighbor_schema = _neighbor_schema(index, payload)
    if not index.nb_points:
        return _apply_batch_transform(
            queries.withColumn("neighbors", F.array().cast(ArrayType(neighbor_schema))),
            digest,
        )
    block_queries = index.locate(queries).withColumn("_radius", F.lit(float(within)))
    if not index.levels:
        return _apply_batch_transform(
            _search_blocks(index, block_queries, queries.columns, k, neighbor_schema),
            digest,
        )

    group_keys = [*index.by, "_home", "_turn"]
    is_wide = F.col("_nb_blocks") > BLOCKS_PER_GROUP
    bounded_queries = materialize(_tighten_search_radius(index, block_queries, k))
    requests, metrics = materialize_with_metrics(
        _build_block_requests(index, bounded_queries, group_keys),
        nb_rows=F.count("*"),
        nb_groups=F.expr("coalesce(ceil(sum(1 / _nb_blocks)), 0)"),
        nb_wide=F.count_if(is_wide),
    )
    narrow_requests = broadcast_if_small(requests.filter(~is_wide), metrics["nb_rows"])
    nb_groups = max(metrics["nb_groups"], index.nb_blocks)
    if not metrics["nb_wide"]:
        return _search_by_shuffling_points(
            index,
            bounded_queries,
            narrow_requests,
            nb_groups,
            k,
            neighbor_schema,
            digest,
        )
    wide_groups = requests.filter(is_wide).select(*group_keys).distinct()
    wide_groups = broadcast_if_small(
        wide_groups, metrics["nb_wide"] // BLOCKS_PER_GROUP
    )
    narrow_queries, wide_queries = (
        bounded_queries.join(wide_groups, group_keys, how)
        for how in ("left_anti", "left_semi")
    )
    narrow_results = _search_by_shuffling_points(
        index,
        narrow_queries.select(bounded_queries.columns),
        narrow_requests,
        nb_groups,
        k,
        neighbor_schema,
        digest,
    )
    wide_results = _search_by_shuffling_queries(
        index, wide_queries.select(bounded_queries.columns), k, neighbor_schema
    )
    return narrow_results.unionByName(_apply_batch_transform(wide_results, digest))


def neighbors_excluding_self(k: int) -> Column:
    """Return the first ``k`` of a point's ``neighbors`` whose ``dst`` differs from its ``src``."""
    return F.expr(f"slice(filter(neighbors, n -> n.dst != src), 1, {k}) AS neighbors")


def _typical_radius_sql(nb_axes: int, k: int) -> str:
    """Build SQL for the radius containing ``k`` points, assuming uniform density within a block.

    Axes along which the bounding box is thinner than the radius should be ignored, which is done
    by taking the largest estimate across all dimensionalities.
    """
    side_lengths = ", ".join(f"_max{n} - _min{n}" for n in range(nb_axes))
    radii = []
    for nb_dims in range(1, nb_axes + 1):
        volume = " * ".join(
            f"sort_array(array({side_lengths}), false)[{n}]" for n in range(nb_dims)
        )
        unit_ball_volume = math.pi ** (nb_dims / 2) / math.gamma(nb_dims / 2 + 1)
        radii.append(
            f"pow({volume} * {double(k / unit_ball_volume)} / _size, {double(1 / nb_dims)})"
        )
    return f"greatest(0D, {', '.join(radii)})"


def _build_halos(index: BlockIndex, k: int) -> DataFrame:
    """Build each block's halo: the nearest outside points whose typical radius reaches its bounds."""
    points = index.with_block_figure("_reach", _typical_radius_sql(len(index.axes), k))
    candidates = index.within(points.withColumnRenamed("block", "_home"), "_reach")
    bucket = F.pmod(F.xxhash64("dst"), F.lit(HALO_SHARES))
    candidates = candidates.filter("block != _home").withColumn("_share", bucket)
    halos = get_top_n_rows(
        candidates, ["_gap", "dst"], POINTS_PER_SHARE, ["block", "_share"]
    )
    return halos.select(index.points.columns)


def _search_with_halos(index: BlockIndex, queries: DataFrame, k: int) -> DataFrame:
    """Find the ``neighbors`` of each query ``src`` within its block and that block's halo."""
    halo_index = replace(index, points=index.points.union(_build_halos(index, k)))
    block_queries = index.locate(queries).withColumn("_radius", F.lit(math.inf))
    neighbor_schema = _neighbor_schema(index, ["dst"])
    return _search_blocks(
        halo_index, block_queries, ["src"], k, neighbor_schema, LISTED_GROUPS_PER_TASK
    )


def build_neighbor_lists(
    points: DataFrame, key: str, axes: Sequence[str], k: int, exact: bool = True
) -> DataFrame:
    """Return the ``k`` nearest ``neighbors`` (``dist``, ``dst``) of each ``src``, excluding itself.

    Ties are broken by lowest key. Among duplicate points, only the first ``k + 1`` keys can appear
    as a neighbour, so only those are indexed and heavy duplication does not slow the search.

    If ``exact`` is false, each block is searched once, together with a halo of surrounding points.
    The lists are still full length with exact distances, but may miss a few nearest neighbours.
    """
    points = points.select(F.col(key).alias("dst"), *axes)
    ranked = get_top_n_rows(points, ["dst"], k + 1, axes)
    index = BlockIndex.build(materialize(ranked.drop("rank_no")), axes, least=k + 1)
    queries = points.withColumnRenamed("dst", "src")
    if exact:
        neighbor_lists = find_nearest_neighbors(index, queries, k + 1, ["dst"])
    else:
        neighbor_lists = _search_with_halos(index, queries, k + 1)
    return neighbor_lists.select("src", neighbors_excluding_self(k))


def explode_neighbor_lists(lists: DataFrame) -> DataFrame:
    """Explode the output of ``build_neighbor_lists`` into one row per source and rank."""
    edges = lists.select("src", F.posexplode("neighbors").alias("place", "neighbor"))
    return edges.selectExpr(
        "src", "place + 1L AS rank_no", "neighbor.dst", "neighbor.dist"
    )
