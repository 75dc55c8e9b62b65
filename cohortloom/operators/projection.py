"""Project new points into a fitted UMAP layout without modifying it."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.forces import NEGATIVE_SAMPLES
from cohortloom.functions.geometry import reshape_to_matrix
from cohortloom.operators.fuzzy import compute_membership_weights
from cohortloom.operators.joins import salted_join
from cohortloom.operators.layout import (
    AXES,
    LayoutSettings,
    with_zero_coordinates,
    index_customers,
    with_coordinates,
)
from cohortloom.operators.neighbors import BatchTransform, find_nearest_neighbors
from cohortloom.operators.spatial import BlockIndex
from cohortloom.runtime import (
    materialize,
    materialize_with_cleanup,
    materialize_with_count,
)

_SITES_PER_RING = 1024


def _sample_indices(cdf: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """For each draw and row of ``cdf``, return the first index whose value exceeds the draw."""
    order = np.argsort(draws)
    flat_bins = (
        np.searchsorted(draws[order], cdf) * len(cdf) + np.arange(len(cdf))[:, None]
    )
    counts = np.bincount(flat_bins.ravel(), minlength=(len(draws) + 1) * len(cdf))
    counts = counts.reshape(-1, len(cdf))
    for previous_row, current_row in zip(counts, counts[1:]):
        current_row += previous_row
    return counts[np.argsort(order)]


def _optimize_positions(
    dist: np.ndarray,
    neighbors: np.ndarray,
    negatives: np.ndarray,
    settings: LayoutSettings,
) -> np.ndarray:
    """Initialize points at their neighbours' weighted mean position, then run gradient descent.

    A point is repelled by the negative samples attached to its neighbours. Each distinct layout
    point is used as a negative sample exactly once, so the samples are uniform over the layout and
    vary between neighbourhoods. All points share one seeded sequence of draws, so a point's final
    position does not depend on the other points in its batch.
    """
    forces = settings.forces
    rng = np.random.default_rng(settings.transform_seed)
    weights = compute_membership_weights(dist)
    cdf = np.cumsum(weights, axis=1)
    positions = (neighbors * weights).sum(axis=2) / cdf[:, -1]
    cdf /= cdf[:, -1:]
    row_offsets = np.arange(0, dist.size, dist.shape[1])
    neighbors = neighbors.reshape(len(neighbors), -1)
    negatives = np.ascontiguousarray(negatives.swapaxes(1, 2))
    nb_steps = settings.transform_epochs * math.ceil(math.log2(dist.shape[1] + 1))
    rates = np.linspace(settings.learning_rate / 4, 0, nb_steps, endpoint=False)
    draws, negative_draws = zip(
        *(
            (rng.random(), rng.integers(dist.shape[1], size=NEGATIVE_SAMPLES))
            for _ in rates
        )
    )
    for rate, neighbor_idx, negative_idx in zip(
        rates, _sample_indices(cdf, np.array(draws)), negative_draws
    ):
        attraction = neighbors.take(row_offsets + neighbor_idx, axis=1)
        repulsion = negatives.take(negative_idx, axis=1)
        positions += rate * forces.attraction(
            np.subtract(positions, attraction, out=attraction), out=attraction
        )
        np.subtract(positions[:, None], repulsion, out=repulsion)
        positions += rate * forces.repulsion(repulsion, out=repulsion).sum(axis=1)
    return positions.T


def _with_negative_samples(points: DataFrame, nb_points: int, seed: int) -> DataFrame:
    """Add a negative sample to each point, in the ``stranger`` column.

    Points are hashed into buckets, and each takes the position of the next one, wrapping around.
    """
    row_hash = F.xxhash64(F.lit(seed), *points.columns)
    window = Window.partitionBy(row_hash % (nb_points // _SITES_PER_RING + 1)).orderBy(
        row_hash
    )
    position = F.struct(*AXES)
    negative_sample = F.coalesce(
        F.lead(position).over(window), F.first(position).over(window)
    )
    return points.withColumn("stranger", negative_sample)


@dataclass(frozen=True)
class FrozenLayout:
    """The output of ``embed``, indexed by its features for projecting new points."""

    index: BlockIndex
    settings: LayoutSettings

    @classmethod
    def of(
        cls, embedded: DataFrame, axes: Sequence[str], settings: LayoutSettings
    ) -> FrozenLayout:
        """Index ``embedded``. Duplicate points each count as a neighbour."""
        distinct_points = embedded.groupBy(*axes, *AXES).agg(
            F.count("*").alias("copies")
        )
        distinct_points = materialize(
            _with_negative_samples(
                *materialize_with_count(distinct_points), settings.transform_seed
            )
        )
        return cls(
            index_customers(distinct_points, axes, settings.n_neighbors), settings
        )

    def project(self, points: DataFrame) -> DataFrame:
        """Add ``x``, ``y`` and ``z`` to materialized ``points``. An empty layout yields no rows."""
        axes = list(self.index.axes)
        settings = self.settings
        if not self.index.nb_points:
            return with_zero_coordinates(points).filter("false")

        def project_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            *fields, negative_struct = batch["neighbors"].flatten().flatten()
            dist, *neighbors = (
                reshape_to_matrix(field, len(batch)) for field in fields
            )
            negatives = [
                reshape_to_matrix(field, len(batch))
                for field in negative_struct.flatten()
            ]
            positions = _optimize_positions(
                dist, np.array(neighbors), np.array(negatives), settings
            )
            return with_coordinates(batch.select(axes), positions)

        def project_distinct_points() -> DataFrame:
            distinct_points = materialize(points.select(*axes).distinct())
            transform = BatchTransform(
                project_batch,
                with_zero_coordinates(distinct_points).schema.toNullable(),
            )
            payload = [*AXES, "stranger"]
            return find_nearest_neighbors(
                self.index,
                distinct_points,
                settings.n_neighbors,
                payload,
                digest=transform,
            )

        positions = materialize_with_cleanup(
            points.sparkSession, project_distinct_points
        )
        return salted_join(points, positions, axes).select(*points.columns, *AXES)
