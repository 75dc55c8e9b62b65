"""Tests for connected components and spanning trees against Kruskal's algorithm."""

import random
from itertools import combinations

import numpy as np

from cohortloom.operators import reach_trees, spatial
from cohortloom.operators.graph import connected_components
from cohortloom.operators.reach_trees import build_spanning_trees
from cohortloom.operators.spatial import BlockIndex
from tests import brute_force, clouds
from tests.compare import assert_rows


def make_skewed_edges():
    """Return a long chain, a star (a third of the edges) and a sparse random graph, with many tied weights."""
    rng = random.Random(2)
    chain = [(n, n + 1) for n in range(250)]
    star = [(1000, 1001 + n) for n in range(250)]
    random_edges = {tuple(sorted(rng.sample(range(2000, 2200), 2))) for _ in range(250)}
    return [
        (float(rng.randrange(6)), *endpoints)
        for endpoints in [*chain, *star, *sorted(random_edges)]
    ]


def partition(labels):
    return {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }


def test_connected_components_match_kruskal(spark, any_limits):
    edges = [*make_skewed_edges(), (0.0, 5000, 5000), (0.0, 1, 0)]
    edges_df = spark.createDataFrame([edge[1:] for edge in edges], "src long, dst long")
    actual = connected_components(edges_df).collect()
    assert len(actual) == len(dict(actual))
    assert partition(dict(actual)) == partition(brute_force.kruskal(edges)[1])


def test_spanning_trees_with_ties_and_distant_groups(spark, any_limits):
    points = np.random.default_rng(0).permutation(
        np.unique(clouds.make_edge_case_points(), axis=0)
    )
    nodes = np.arange(len(points))
    core_distances = nodes % 4 * 0.2
    spaces = np.minimum(nodes // 10, 1)
    reachability = np.maximum(
        brute_force.pairwise_distances(points, points),
        np.maximum.outer(core_distances, core_distances),
    )
    edges = [
        (reachability[a, b], a, b)
        for a, b in combinations(nodes, 2)
        if spaces[a] == spaces[b]
    ]
    points_df = clouds.create_points_df(
        spark, points, node=nodes, core=core_distances, space=spaces
    )
    trees = build_spanning_trees(
        BlockIndex.build(points_df, clouds.FEATURE_COLUMNS, ["space"])
    )
    assert_rows(trees, brute_force.kruskal(edges)[0])


def test_spanning_tree_is_exact_when_one_component_holds_all_sampled_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(spatial, "BLOCK_SIZE", 24)
    monkeypatch.setattr(reach_trees, "NB_SCOUTS", 6)
    monkeypatch.setattr(reach_trees, "NODES_PER_TASK", 48)
    points = np.outer(
        np.arange(72) / 100 + np.repeat([0, 50, 52], [36, 18, 18]), [1, 0, 0, 0]
    )
    points_df = clouds.create_points_df(
        spark, points, node=np.arange(72), core=np.zeros(72), space=np.zeros(72)
    )
    trees = build_spanning_trees(
        BlockIndex.build(points_df, clouds.FEATURE_COLUMNS, ["space"])
    )
    assert_rows(trees.select("src", "dst"), [(node, node + 1) for node in range(71)])
