"""Tests that later spanning tree passes search fewer points without dropping any edges."""

import numpy as np
import pytest

from cohortloom.operators import reach_trees
from cohortloom.operators.dbcv_tiles import Block, build_spanning_tree
from cohortloom.operators.spatial import BlockIndex
from tests import clouds


@pytest.fixture
def searched(tiny_limits, monkeypatch):
    """Record the number of points in each pass's bounds search."""
    point_counts = []
    original_bounds = reach_trees._bounds

    def count_and_search(index, blocks):
        point_counts.append(index.points.count())
        return original_bounds(index, blocks)

    monkeypatch.setattr(reach_trees, "_bounds", count_and_search)
    return point_counts


def assert_exact_tree(spark, points, core_distances):
    nodes = np.arange(len(points))
    points_df = clouds.create_points_df(
        spark, points, node=nodes, core=core_distances, space=0 * nodes
    )
    tree_df = reach_trees.build_spanning_trees(
        BlockIndex.build(points_df, clouds.FEATURE_COLUMNS, ["space"])
    )
    assert sorted(tree_df.collect()) == sorted(
        zip(*build_spanning_tree(Block(nodes, points, core_distances)))
    )


def test_later_passes_compute_bounds_for_fewer_points(spark, searched):
    rng = np.random.default_rng(2)
    points = rng.normal(3 * np.eye(4)[np.arange(140) % 3], 0.2)
    assert_exact_tree(spark, points, rng.integers(5, 10, len(points)) / 10)
    assert max(searched[1:]) < searched[0] / 2


def test_chain_of_hubs_converges_in_one_pass(spark, searched):
    positions = np.arange(140)
    core_distances = (
        np.where(positions % 7, 0.6, 0.36)
        + np.random.default_rng(2).random(len(positions)) / 10
    )
    assert_exact_tree(spark, np.outer(positions, [0.05, 0, 0, 0]), core_distances)
    assert len(searched) == 1
