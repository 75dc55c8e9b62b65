"""Tests that the layout preserves neighbours, separates distant groups and is deterministic."""

import tracemalloc

import numpy as np
import pytest

from cohortloom.functions.forces import LayoutGradients
from cohortloom.operators import layout, projection
from cohortloom.operators.layout import LayoutSettings, embed
from cohortloom.operators.projection import FrozenLayout
from tests import brute_force, clouds
from tests.clouds import FEATURE_COLUMNS

SETTINGS = LayoutSettings(n_neighbors=15)


def test_similarity_curve_matches_published_umap_parameters():
    assert LayoutGradients.fit(min_dist=0.1, spread=1) == pytest.approx(
        (1.577, 0.895), abs=1e-3
    )


def test_layout_across_many_partitions(spark, tiny_limits):
    points, labels = clouds.make_blobs()
    points_df = clouds.create_points_df(spark, points)
    embedded_df = embed(points_df, FEATURE_COLUMNS, SETTINGS)
    positions = clouds.collect_matrix(embedded_df, layout.AXES)

    assert (
        brute_force.adjusted_rand_index(brute_force.dbscan(positions, 0.6)[0], labels)
        > 0.9
    )
    input_neighbors = brute_force.neighbors(points, 10)[0]
    layout_neighbors = brute_force.neighbors(positions, 30)[0]
    assert (input_neighbors[:, :, None] == layout_neighbors[:, None]).any(
        axis=2
    ).mean() > 0.85
    rerun_df = embed(points_df.repartition(5), FEATURE_COLUMNS, SETTINGS)
    assert (clouds.collect_matrix(rerun_df, layout.AXES) == positions).all()

    held_out, held_out_labels = clouds.make_blobs(size=40, seed=6)
    frozen_layout = FrozenLayout.of(embedded_df, FEATURE_COLUMNS, SETTINGS)
    projected = clouds.collect_matrix(
        frozen_layout.project(clouds.create_points_df(spark, held_out)), layout.AXES
    )
    assert (
        labels[brute_force.pairwise_distances(projected, positions).argmin(axis=1)]
        == held_out_labels
    ).all()
    single_projection = clouds.collect_matrix(
        frozen_layout.project(clouds.create_points_df(spark, held_out[:1])), layout.AXES
    )
    assert (single_projection == projected[:1]).all()


def test_partitioned_layout_handles_rare_group_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(layout, "NODES_PER_PART", 1000)
    rng = np.random.default_rng(1)
    rare = rng.normal([0, 0, 0, 9], 0.1, (8, 4))
    common = rng.normal(0, [1, 1, 0.3, 0.2], (16_000, 4))
    points = np.vstack([rare, common, np.repeat(common[:1], 8000, axis=0)])
    embedded_df = embed(
        clouds.create_points_df(spark, points),
        FEATURE_COLUMNS,
        LayoutSettings(n_neighbors=8),
    )
    positions = clouds.collect_matrix(embedded_df, layout.AXES)
    assert len(positions) == len(points) and np.isfinite(positions).all()
    dist = brute_force.pairwise_distances(positions[:8], positions)
    assert dist[:, :8].max() < 0.6 < dist[:, 8:].min()


def test_duplicates_count_as_neighbors(spark):
    # With n_neighbors=4, the three duplicates at 1 fill the neighbour list of 0, excluding 2.5.
    points_df = clouds.create_points_df(
        spark, np.outer([0, 1, 1, 1, 2.5], [1, 0, 0, 0])
    )
    index = layout.index_customers(
        points_df.groupBy(*FEATURE_COLUMNS).count().toDF(*FEATURE_COLUMNS, "copies"),
        FEATURE_COLUMNS,
        4,
    )
    nodes = (
        layout._build_adjacency_lists(index, 1, LayoutSettings(n_neighbors=4))
        .orderBy("a")
        .collect()
    )
    assert [[edge.tail for edge in node.links] for node in nodes] == [
        [2],
        [1, 2, 3],
        [2],
    ]


@pytest.mark.parametrize("nb_distinct", [1, 2, 3])
def test_duplicates_share_finite_positions_with_few_distinct_points(spark, nb_distinct):
    points_df = clouds.create_points_df(
        spark, np.repeat(np.eye(4)[:nb_distinct], 4, axis=0)
    )
    embedded_df = embed(points_df, FEATURE_COLUMNS, LayoutSettings())
    positions = clouds.collect_matrix(embedded_df, layout.AXES)
    assert len(positions) == 4 * nb_distinct
    assert len(np.unique(positions, axis=0)) == nb_distinct
    projected_df = FrozenLayout.of(
        embedded_df, FEATURE_COLUMNS, LayoutSettings()
    ).project(points_df)
    assert np.isfinite(
        np.vstack([positions, clouds.collect_matrix(projected_df, layout.AXES)])
    ).all()


@pytest.mark.parametrize(
    "bad", [{"n_neighbors": 1}, {"min_dist": 2}, {"spread": 0}, {"n_sweeps": 0}]
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        LayoutSettings(**bad)


def test_neighbor_sampling_has_low_memory_overhead():
    size = layout.NODES_PER_PART
    rng = np.random.default_rng(0)
    tails = np.arange(10 * size)
    subgraph = layout._LayoutSubgraph(
        None, None, np.full(size, 10), tails, rng.random(len(tails))
    )
    tracemalloc.start()
    try:
        _, samples = layout._sample_neighbors(subgraph, rng)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (samples // 10 == np.arange(size)).all()
    assert peak_bytes < 16 * samples.size


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_in_place_gradients_match_formula_exactly(dtype):
    a, b = gradients = SETTINGS.forces
    offsets = np.random.default_rng(0).normal(0, 0.3, (3, 5, 400)).astype(dtype)
    squared_dist = np.square(offsets).sum(axis=0)
    repulsion = 2 * b / ((0.001 + squared_dist) * (1 + a * squared_dist**b))
    squared_dist += 1e-12
    attraction = (
        -2 * b * (a * squared_dist**b) / (squared_dist * (1 + a * squared_dist**b))
    )
    for gradient_fn, factors in (
        (gradients.attraction, attraction),
        (gradients.repulsion, repulsion),
    ):
        steps = offsets.copy()
        assert gradient_fn(steps, out=steps) is steps
        assert np.array_equal(steps, np.clip(offsets * factors, -4, 4))
        assert np.array_equal(steps, gradient_fn(offsets))


def test_batched_neighbor_sampling_matches_per_step_sampling():
    rng = np.random.default_rng(0)
    cdf = np.sort(rng.integers(11, size=(40, 15)) / 10)
    cdf[:, -1] = 1
    draws = np.append(rng.random(30), [0, 0.5, 0.5])
    expected = [np.argmax(cdf > draw, axis=1) for draw in draws]
    assert np.array_equal(projection._sample_indices(cdf, draws), expected)
