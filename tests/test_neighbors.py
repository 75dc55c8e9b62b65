"""Tests for the block index, nearest neighbours and fuzzy weights against a brute-force reference."""

import numpy as np
import pytest

from cohortloom.operators import neighbors, spatial
from cohortloom.operators.fuzzy import build_fuzzy_graph
from cohortloom.operators.neighbors import (
    find_nearest_neighbors,
    build_neighbor_lists,
    explode_neighbor_lists,
)
from cohortloom.operators.spatial import BlockIndex
from tests import brute_force, clouds
from tests.clouds import FEATURE_COLUMNS, key
from tests.compare import assert_rows


def compute_exact_knn_edges(points, k):
    return [
        (key(src), rank, key(dst), float(dist))
        for src, neighbor_lists in enumerate(zip(*brute_force.neighbors(points, k)))
        for rank, (dst, dist) in enumerate(zip(*neighbor_lists), start=1)
    ]


def test_blocks_are_bounded_and_ignore_row_order(spark, tiny_limits):
    points_df = clouds.create_points_df(
        spark, np.unique(clouds.make_edge_case_points(), axis=0)
    )
    index = BlockIndex.build(points_df, FEATURE_COLUMNS, least=5)
    blocks = clouds.collect_matrix(index.points, ["block"])
    assert len(blocks) == points_df.count()
    assert len(index.levels) > 1
    assert np.unique(blocks, return_counts=True)[1].max() <= 2 * spatial.BLOCK_SIZE
    rebuilt_index = BlockIndex.build(points_df.repartition(5), FEATURE_COLUMNS, least=5)
    assert (clouds.collect_matrix(rebuilt_index.points, ["block"]) == blocks).all()


def test_graph_is_exact_with_ties_and_duplicates(spark, any_limits):
    points = clouds.make_edge_case_points()
    edges = explode_neighbor_lists(
        build_neighbor_lists(
            clouds.create_points_df(spark, points), "id", FEATURE_COLUMNS, 9
        )
    )
    assert_rows(edges, compute_exact_knn_edges(points, 9), tolerance=0)


@pytest.mark.parametrize("size", [0, 1, 2, 4])
def test_graph_is_complete_with_fewer_than_k_points(spark, size):
    points = clouds.make_blobs()[0][:size]
    neighbor_lists = build_neighbor_lists(
        clouds.create_points_df(spark, points), "id", FEATURE_COLUMNS, 9
    )
    assert_rows(
        explode_neighbor_lists(neighbor_lists), compute_exact_knn_edges(points, 9)
    )
    assert build_fuzzy_graph(neighbor_lists).count() == size * (size - 1) // 2


def test_finds_neighbors_for_queries_far_outside_index(spark, tiny_limits):
    points = clouds.make_blobs()[0]
    queries = clouds.make_edge_case_points() + [0, -9, 0, 0]
    index = BlockIndex.build(
        clouds.create_points_df(spark, points), FEATURE_COLUMNS, least=30
    )
    actual = (
        find_nearest_neighbors(
            index, clouds.create_points_df(spark, queries), 30, ["id"]
        )
        .orderBy("id")
        .collect()
    )
    expected = np.argsort(
        brute_force.pairwise_distances(queries, points), axis=1, kind="stable"
    )[:, :30]
    assert [[n.id for n in row.neighbors] for row in actual] == [
        list(map(key, r)) for r in expected
    ]


def test_approximate_search_has_high_recall_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(spatial, "BLOCK_SIZE", 100)
    monkeypatch.setattr(spatial, "FANOUT", 8)
    monkeypatch.setattr(neighbors, "POINTS_PER_SHARE", 100)
    points = np.vstack(
        [
            clouds.make_edge_case_points(),
            np.random.default_rng(0).standard_t(3, (2000, 4)),
        ]
    )
    edges = explode_neighbor_lists(
        build_neighbor_lists(
            clouds.create_points_df(spark, points),
            "id",
            FEATURE_COLUMNS,
            9,
            exact=False,
        )
    )
    actual = sorted(edges.collect())
    exact_dist = brute_force.pairwise_distances(points, points)
    assert len(
        {(edge.src, edge.dst) for edge in actual if edge.src != edge.dst}
    ) == 9 * len(points)
    assert all(
        edge.dist == exact_dist[int(edge.src[1:]), int(edge.dst[1:])] for edge in actual
    )
    dist = np.reshape([edge.dist for edge in actual], (-1, 9))
    assert (np.diff(dist) >= 0).all()
    assert 0.9 <= (dist <= brute_force.neighbors(points, 9)[1][:, -1:]).mean() < 1


def test_fuzzy_weights_match_bisection(spark):
    points = clouds.make_edge_case_points()
    graph = build_fuzzy_graph(
        build_neighbor_lists(
            clouds.create_points_df(spark, points), "id", FEATURE_COLUMNS, 15
        )
    )
    expected = brute_force.fuzzy_weights(points, 15)
    assert_rows(
        graph, [(key(a), key(b), weight) for (a, b), weight in expected.items()]
    )


def test_finds_blocks_within_radius_without_interpreted_expressions(spark, tiny_limits):
    index = BlockIndex.build(
        clouds.create_points_df(spark, clouds.make_blobs()[0]), FEATURE_COLUMNS
    )
    queries = clouds.make_blobs(size=10, seed=8)[0]
    candidates_df = index.within(clouds.create_points_df(spark, queries), "1.5").select(
        "id", "block"
    )
    lower_bounds, upper_bounds = (
        clouds.collect_matrix(index.blocks, [f"{prefix}{n}" for n in range(4)], "block")
        for prefix in ("_min", "_max")
    )
    blocks = clouds.collect_matrix(index.blocks, ["block"], "block").ravel().tolist()
    block_dist = np.linalg.norm(
        queries[:, None] - queries[:, None].clip(lower_bounds, upper_bounds), axis=2
    )
    assert_rows(
        candidates_df,
        [(key(row), blocks[n]) for row, n in np.argwhere(block_dist <= 1.5)],
    )
    assert (
        "lambdafunction"
        not in candidates_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize("blocks_per_group", [1, 6])
def test_graph_is_exact_when_queries_span_block_groups(
    spark, tiny_limits, monkeypatch, blocks_per_group
):
    monkeypatch.setattr(neighbors, "BLOCKS_PER_GROUP", blocks_per_group)
    points = clouds.make_edge_case_points()
    edges = explode_neighbor_lists(
        build_neighbor_lists(
            clouds.create_points_df(spark, points), "id", FEATURE_COLUMNS, 9
        )
    )
    assert_rows(edges, compute_exact_knn_edges(points, 9), tolerance=0)
