"""A distributed UMAP layout in three dimensions.

Each distinct point is a node of the fuzzy neighbour graph. Nodes are dealt into *parts* of a few
thousand, made of whole spatial blocks, so most edges stay inside a part. In one *sweep* every part
runs many epochs of gradient descent on its own nodes while all others stand still; then positions
are exchanged by a shuffle. A node sends its position to the parts that hold its neighbours, and to
one part at random, which gives each part a fair sample of the whole layout to be repelled by.
Sweeps get shorter as the learning rate falls, so the seams between parts close. The starting
positions are the principal components of all points. Identical points share a node, but each of
them counts in a neighbourhood.

Nothing depends on row order, partitioning or cluster size: one input and seed give one layout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.functions.forces import NEGATIVE_SAMPLES, LayoutGradients
from cohortloom.functions.geometry import to_coordinate_matrix, reshape_to_matrix
from cohortloom.functions.lottery import WeightedSampler
from cohortloom.functions.packed import pack_binary_array, unpack
from cohortloom.operators.fuzzy import compute_membership_weights
from cohortloom.operators.joins import salted_join
from cohortloom.operators.neighbors import BatchTransform, find_nearest_neighbors
from cohortloom.operators.spatial import (
    BlockIndex,
    group_in_partitions,
    block_partition_id,
)
from cohortloom.runtime import (
    materialize,
    materialize_with_cleanup,
    materialize_with_count,
    task_count,
)

Rows = TypeVar("Rows", pa.Table, pa.RecordBatch)

AXES = ("x", "y", "z")

NODES_PER_PART = 8192

_SAMPLES_PER_NODE = 128
_NODE_BATCH_SIZE = 1024
_INITIAL_SPREAD = 3.0
# A node's id is its part, followed by this many bits of its number within the part.
_NODE_BITS = 32
_NEIGHBOR_PROBS_SCHEMA = (
    "part int, src long, copies long, dst binary, dst_copies binary, chance binary"
)
_LINKS_SCHEMA = "links array<struct<tail: long, weight: float>>, audience array<int>"


@dataclass(frozen=True)
class LayoutSettings:
    """UMAP's parameters. A neighbourhood of ``n_neighbors`` counts the point itself.

    The ``n_epochs`` of a fit are spread over ``n_sweeps`` exchanges of positions between tasks.
    Later points are placed in ``transform_epochs``.
    """

    n_neighbors: int = 50
    min_dist: float = 0.1
    spread: float = 1.0
    n_epochs: int = 200
    learning_rate: float = 1.0
    seed: int = 12
    transform_seed: int = 42
    n_sweeps: int = 6
    transform_epochs: int = 30

    def __post_init__(self) -> None:
        if (
            self.n_neighbors < 2
            or min(self.n_epochs, self.n_sweeps, self.transform_epochs) < 1
        ):
            raise ValueError(
                "A layout needs at least 2 neighbours, 1 epoch and 1 sweep"
            )
        if not (0 <= self.min_dist <= self.spread and self.spread > 0):
            raise ValueError("min_dist must lie between 0 and a positive spread")

    @property
    def forces(self) -> LayoutGradients:
        """The gradients that these settings imply."""
        return LayoutGradients.fit(self.min_dist, self.spread)


def with_coordinates(rows: Rows, positions: np.ndarray) -> Rows:
    """Append ``positions``, one per row, as the layout's columns."""
    for name, values in zip(AXES, positions.T):
        rows = rows.append_column(name, pa.array(values))
    return rows


class _LayoutSubgraph(NamedTuple):
    """What gradient descent sees: the moving nodes first, then those that stand still.

    A node is picked to repel another with the probability in ``chances``. The moving nodes have
    ``sizes`` links each, listed one node after the other in ``tails`` and ``weights``.
    """

    positions: np.ndarray
    chances: np.ndarray
    sizes: np.ndarray
    tails: np.ndarray
    weights: np.ndarray


def _sample_neighbors(
    scene: _LayoutSubgraph, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Each moving node's total weight, and rows of neighbours drawn in proportion to weight."""
    ends = np.cumsum(scene.sizes) - 1
    running = np.cumsum(scene.weights, dtype=float)
    degree = np.diff(running[ends], prepend=0)
    shifts = rng.random((len(ends), 1))
    before = running[ends] - degree
    drawn = np.empty((len(ends), _SAMPLES_PER_NODE), np.int32)
    for start in range(0, len(ends), _NODE_BATCH_SIZE):
        rows = slice(start, start + _NODE_BATCH_SIZE)
        strata = (np.arange(_SAMPLES_PER_NODE) + shifts[rows]) / _SAMPLES_PER_NODE
        links = np.searchsorted(
            running, before[rows, None] + degree[rows, None] * strata, "right"
        )
        drawn[rows] = scene.tails[np.minimum(links, ends[rows, None])]
    return degree, np.ascontiguousarray(rng.permuted(drawn, axis=1, out=drawn).T)


def _descend(
    scene: _LayoutSubgraph,
    rates: np.ndarray,
    forces: LayoutGradients,
    rng: np.random.Generator,
) -> np.ndarray:
    """The moving nodes' positions after one epoch per rate. All step at once, one edge each."""
    degree, neighbors = _sample_neighbors(scene, rng)
    positions = np.ascontiguousarray(scene.positions.T, dtype=np.float32)
    repellers = WeightedSampler(scene.chances)
    nb_moving = len(degree)
    nb_steps = math.ceil(degree.mean())
    moving = positions[:, :nb_moving]
    pushes = np.empty((len(moving), NEGATIVE_SAMPLES, nb_moving), np.float32)
    for rate in rates:
        gain = (rate * degree / nb_steps).astype(np.float32)
        pool = positions.take(repellers.draw(2 * nb_moving + 64, rng), axis=1)
        for _ in range(nb_steps):
            # An edge is sampled from both of its ends, and pulls on both each time.
            for row in rng.integers(_SAMPLES_PER_NODE, size=2):
                pull = positions.take(neighbors[row], axis=1)
                forces.attraction(np.subtract(moving, pull, out=pull), out=pull)
                moving += np.multiply(pull, gain, out=pull)
            starts = rng.integers(pool.shape[1] - nb_moving + 1, size=NEGATIVE_SAMPLES)
            for sample, start in enumerate(starts.tolist()):
                np.subtract(
                    moving, pool[:, start : start + nb_moving], out=pushes[:, sample]
                )
            push = forces.repulsion(pushes, out=pushes).sum(axis=1)
            moving += np.multiply(push, gain, out=push)
    return moving.T.astype(float)


def _with_initial_positions(
    nodes: DataFrame, sites: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Start every node at its projection on the principal axes of all ``sites``."""
    moments = [F.covar_pop(a, b) for a in axes for b in axes]
    covariance = np.reshape(sites.agg(*moments).first(), (len(axes), len(axes)))
    # Rounding here and below keeps the order of summation and the solver's whims out of the layout.
    unit = float(f"{covariance.max():.2g}")
    directions = np.linalg.eigh((covariance / unit).round(4))[1][:, ::-1]
    directions *= np.where(directions.max(axis=0) >= -directions.min(axis=0), 1, -1)
    weights = (
        np.pad(directions.round(4).T, ((0, len(AXES)), (0, 0)))
        * _INITIAL_SPREAD
        / unit**0.5
    )
    starts = {}
    for name, direction, prime in zip(AXES, weights.tolist(), (2, 3, 5)):
        # Nodes that started on the very same spot would feel no force to part them.
        nudge = 0.01 * F.sin(F.col("node") * math.sqrt(prime))
        starts[name] = sum(
            (F.col(axis) * weight for axis, weight in zip(axes, direction)), nudge
        )
    # Fresh column identities, as the first sweep groups these rows together with ``nodes``.
    return nodes.withColumns(starts).toDF(*nodes.columns, *AXES)


def index_customers(sites: DataFrame, axes: Sequence[str], k: int) -> BlockIndex:
    """Index each site once per person, numbered in ``copy``. Over ``k`` are never needed."""
    persons = sites.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
    )
    return BlockIndex.build(persons, axes, least=k)


def with_zero_coordinates(points: DataFrame) -> DataFrame:
    """``points`` with layout coordinates of 0."""
    return points.withColumns(dict.fromkeys(AXES, F.lit(0.0)))


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first row, and every row that differs from the one before it."""
    return np.flatnonzero(
        np.any([np.diff(c, prepend=c[:1] - 1) != 0 for c in columns], axis=0)
    )


def _compute_neighbor_probs(lists: pa.RecordBatch) -> pa.RecordBatch:
    """The ``chance`` that a person of ``src`` has a given person of each ``dst`` as a neighbour.

    A site tells its own ``part`` of all its choices, and other parts of those that concern them.
    """
    src = lists["src"].to_numpy()
    copies = lists["copies"].to_numpy()
    # The first of a site's nearest persons stands for the one whose list it is.
    fields = lists["neighbors"].flatten().flatten()
    dist, dst, dst_copies = (
        reshape_to_matrix(field, len(lists))[:, 1:] for field in fields
    )
    row, place = np.nonzero(dst != src[:, None])
    weight, dst, dst_copies = (
        table[row, place]
        for table in (compute_membership_weights(dist), dst, dst_copies)
    )
    first = _find_run_starts(row, dst)
    chance = weight[first] / dst_copies[first] * np.diff(first, append=len(row))
    row, dst, dst_copies = row[first], dst[first], dst_copies[first]

    here = src[row] >> _NODE_BITS
    there = dst >> _NODE_BITS
    abroad = np.flatnonzero(here != there)
    abroad = abroad[np.argsort(there[abroad], kind="stable")]
    sent = np.append(np.arange(len(row)), abroad)
    part = np.append(here, there[abroad])
    first = _find_run_starts(row[sent], part)
    offsets = np.append(first, len(sent))
    sender = row[sent[first]]
    chosen = {"dst": dst, "dst_copies": dst_copies, "chance": chance}
    return pa.record_batch(
        {
            "part": part[first].astype(np.int32),
            "src": src[sender],
            "copies": copies[sender],
        }
        | {
            name: pack_binary_array(offsets, values[sent])
            for name, values in chosen.items()
        }
    )


def _unpack_neighbor_probs(choices: pa.Table) -> list[np.ndarray]:
    """Per single choice: ``src``, its copies, ``dst``, its copies, and the chance."""
    dst, sizes = unpack(choices["dst"], np.int64)
    src, copies = (choices[name].to_numpy().repeat(sizes) for name in ("src", "copies"))
    dst_copies, _ = unpack(choices["dst_copies"], np.int64)
    chance, _ = unpack(choices["chance"], np.float64)
    return [src, copies, dst, dst_copies, chance]


def _with_links(
    nodes: pa.Table, choices: list[np.ndarray], settings: LayoutSettings
) -> pa.Table:
    """Add to consecutive nodes how strongly all persons of each ``tail`` pull on one of theirs.

    Two persons are linked if either has the other among its neighbours. Without copies, this is
    the fuzzy graph in both directions. A crowd pulls no harder than a whole neighbourhood does.
    """
    ids = nodes["node"].to_numpy()
    lightest = 1 / settings.n_epochs
    # A crowd may have no neighbour but itself, and every node needs a link.
    crowds = ids[nodes["copies"].to_numpy() > 1]
    ways = [
        (crowds, crowds, np.ones(len(crowds), np.int64), np.full(len(crowds), lightest))
    ]
    src, copies, dst, dst_copies, chance = choices
    for node, tail, nb in ((src, dst, dst_copies), (dst, src, copies)):
        rows = np.flatnonzero((ids[0] <= node) & (node <= ids[-1]))
        ways.append((node[rows], tail[rows], nb[rows], chance[rows]))
    node, tail, nb, chance = map(np.concatenate, zip(*ways))
    order = np.lexsort((tail, (node - ids[0]).astype(np.uint16)))
    starts = _find_run_starts(node[order], tail[order])
    one = order[starts]
    other = order[np.append(starts[1:], len(order)) - 1]
    forth = chance[one]
    back = np.where(one == other, 0, chance[other])
    chance = forth + back - forth * back
    # A lighter edge would not be sampled once in all the epochs.
    own_copies = nodes["copies"].to_numpy()[node[one] - ids[0]]
    is_kept = chance * np.maximum(own_copies, nb[one]) >= lightest
    node, tail, nb = (values[one[is_kept]] for values in (node, tail, nb))
    weight = np.minimum(chance[is_kept] * nb, math.log2(settings.n_neighbors)).astype(
        np.float32
    )

    def per_node(owners: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(owners.searchsorted(ids), len(owners)), values
        )

    links = per_node(
        node, pa.StructArray.from_arrays([tail, weight], ["tail", "weight"])
    )
    parts = (tail >> _NODE_BITS).astype(np.int32)
    starts = _find_run_starts(node, parts)
    linked = nodes.drop_columns(["copies", "_lane"]).append_column("links", links)
    return linked.append_column("audience", per_node(node[starts], parts[starts]))


def _partition_count(nodes: DataFrame, nb_parts: int) -> int:
    return task_count(nodes.sparkSession, nb_parts, groups_per_task=8)


def _build_adjacency_lists(
    index: BlockIndex, nb_parts: int, settings: LayoutSettings
) -> DataFrame:
    """Per node: its part, its ``links``, and the ``audience`` of parts that hold its neighbours.

    In few dimensions a distinct point is a near neighbour of only a bounded number of others.
    """
    k, axes = settings.n_neighbors, index.axes
    number = F.dense_rank().over(Window.partitionBy("part").orderBy(*axes))
    persons = materialize(
        index.points.withColumn("part", block_partition_id(nb_parts)).withColumn(
            "dst", F.shiftleft(F.col("part").cast("long"), _NODE_BITS) + number
        )
    )
    nodes = persons.filter("copy = 1").withColumnRenamed("dst", "node")
    sources = nodes.select(F.col("node").alias("src"), "copies", *axes)
    digest = BatchTransform(
        _compute_neighbor_probs, StructType.fromDDL(_NEIGHBOR_PROBS_SCHEMA)
    )
    choices = find_nearest_neighbors(
        replace(index, points=persons), sources, k, ["dst", "copies"], digest=digest
    )

    def link(own: pa.Table, heard: pa.Table) -> pa.Table:
        own, starts = own.sort_by("node"), range(0, len(own), _NODE_BATCH_SIZE)
        pieces = (own.slice(start, _NODE_BATCH_SIZE) for start in starts)
        listed = _unpack_neighbor_probs(heard)
        return pa.concat_tables(
            _with_links(piece, listed, settings) for piece in pieces
        )

    nodes = nodes.select("part", "node", *axes, "copies")
    nb_lanes = _partition_count(nodes, nb_parts)
    owners, listeners = (
        group_in_partitions(frame, nb_lanes, F.col("part"), "part")
        for frame in (nodes, choices)
    )
    schema = StructType(
        [*nodes.drop("copies").schema, *StructType.fromDDL(_LINKS_SCHEMA)]
    )
    return owners.cogroup(listeners).applyInArrow(link, schema)


def _build_subgraph(own: pa.Table, heard: pa.Table, nb_nodes: int) -> _LayoutSubgraph:
    """A part's sorted nodes, their neighbours elsewhere, and a sample that stands for the rest."""
    links = own["tails"].combine_chunks()
    tails = links.flatten().to_numpy()
    weights = own["weights"].combine_chunks().flatten()
    known, rows = np.unique(heard["node"].to_numpy(), return_index=True)
    tails = np.searchsorted(known, tails)
    remoteness = np.full(len(known), 2)
    remoteness[tails] = 1
    remoteness[np.searchsorted(known, own["node"].to_numpy())] = 0
    order = np.argsort(remoteness, kind="stable")
    nb_near = np.count_nonzero(remoteness < 2)
    stands_for = np.ones(len(known))
    stands_for[nb_near:] = (nb_nodes - nb_near) / max(len(known) - nb_near, 1)
    return _LayoutSubgraph(
        positions=to_coordinate_matrix(heard, AXES)[rows[order]],
        chances=stands_for / stands_for.sum(),
        sizes=links.value_lengths().to_numpy(),
        tails=np.argsort(order)[tails],
        weights=weights.to_numpy(),
    )


def _run_sweep(
    graph: DataFrame,
    placed: DataFrame,
    number: int,
    nb_nodes: int,
    nb_parts: int,
    settings: LayoutSettings,
) -> DataFrame:
    """Exchange the positions in ``placed`` and run the epochs of sweep ``number``."""
    first, last = (
        round(settings.n_epochs * (1 - (1 - n / settings.n_sweeps) ** 2))
        for n in (number, number + 1)
    )
    rates = settings.learning_rate * (1 - np.arange(first, last) / settings.n_epochs)
    forces, seed = settings.forces, settings.seed

    def relax(own: pa.Table, heard: pa.Table) -> pa.Table:
        own = own.sort_by("node")
        moved = np.zeros((0, len(AXES)))
        if len(own):
            rng = np.random.default_rng([seed, number, own["part"][0].as_py()])
            moved = _descend(_build_subgraph(own, heard, nb_nodes), rates, forces, rng)
        return with_coordinates(own.drop_columns(["tails", "weights", "_lane"]), moved)

    drawn = f"int(pmod(xxhash64(node, {seed}, {number}), {nb_parts}))"
    messages = placed.selectExpr(
        f"explode(array_union(audience, array(part, {drawn}))) AS part", "node", *AXES
    )
    nb_lanes = _partition_count(graph, nb_parts)
    owners, listeners = (
        group_in_partitions(frame, nb_lanes, F.col("part"), "part")
        for frame in (graph, messages)
    )
    return owners.cogroup(listeners).applyInArrow(relax, placed.schema)


def _compute_layout(
    points: DataFrame, axes: Sequence[str], settings: LayoutSettings
) -> DataFrame:
    """The distinct points with their positions."""
    sites, nb_sites = materialize_with_count(
        points.groupBy(*axes).agg(F.count("*").alias("copies"))
    )
    if nb_sites < 2:
        return with_zero_coordinates(sites.drop("copies"))
    index = index_customers(sites, axes, settings.n_neighbors)
    nb_parts = min(index.nb_blocks, 8 * math.ceil(nb_sites / (8 * NODES_PER_PART)))
    # Two plain arrays take under half the room of an array of structs in a shuffle.
    links = {"tails": F.col("links.tail"), "weights": F.col("links.weight")}
    graph = materialize(
        _build_adjacency_lists(index, nb_parts, settings)
        .withColumns(links)
        .drop("links")
    )
    placed = _with_initial_positions(graph.drop(*links), sites, axes)
    for number in range(settings.n_sweeps):
        placed = _run_sweep(graph, placed, number, nb_sites, nb_parts, settings)
    return placed.select(*axes, *AXES)


def embed(
    points: DataFrame, axes: Sequence[str], settings: LayoutSettings
) -> DataFrame:
    """Add ``x``, ``y`` and ``z`` to stored ``points``. Identical points share one position."""
    positions = materialize_with_cleanup(
        points.sparkSession, lambda: _compute_layout(points, axes, settings)
    )
    return salted_join(points, positions, axes).select(*points.columns, *AXES)
