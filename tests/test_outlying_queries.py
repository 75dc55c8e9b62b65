"""Tests for queries outside the reference point range, such as the recency of newer customers."""

import numpy as np
import pytest

from cohortloom.functions.geometry import pairwise_distances
from cohortloom.operators import neighbors


def make_outlying_queries(nb_points):
    rng = np.random.default_rng(1)
    points = np.column_stack(
        [rng.integers(20, size=nb_points) / 150, rng.random(nb_points)]
    )
    queries = np.column_stack(
        [-rng.integers(270, size=256) / 150, rng.normal(0.5, 0.002, 256)]
    )
    return queries, points


def test_outlying_queries_need_few_distance_computations():
    queries, points = make_outlying_queries(20_000)
    tiles = neighbors._iter_tiles(queries, points, 10, np.full(len(queries), np.inf))
    assert sum(dist.size for _, _, dist in tiles) < 100 * len(queries)


@pytest.mark.parametrize("unit", [1e-7, 1, 1e9])
def test_outlying_queries_return_exact_nearest_neighbors(unit):
    queries, points = (unit * coords.round(2) for coords in make_outlying_queries(3000))
    expected = np.argsort(pairwise_distances(queries, points), axis=1, kind="stable")[
        :, :10
    ]
    assert np.array_equal(
        neighbors.find_nearest_local(queries, points, 10)[1], expected.ravel()
    )
