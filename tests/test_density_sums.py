"""Tests for the density sums used in core distances against a brute-force reference."""

import numpy as np
import pytest

from cohortloom.operators import density_sums
from cohortloom.operators.dbcv_tiles import Block
from tests import brute_force


def strip(size, nb_axes):
    """Return a long, thin point cloud and its weights, with a discrete day axis and a few duplicates."""
    rng = np.random.default_rng(7)
    points = np.zeros((size, nb_axes))
    points[:, 0] = np.sort(rng.integers(size // 20, size=size)) / 100
    points[:, 1] = rng.random(size) / 4
    points[:, 2] = rng.integers(2, size=size) / 10
    points[1::500] = points[::500]
    return points, rng.integers(4, size=size).astype(float)


def compute_density_sums(points, weights):
    chunks = np.split(np.arange(len(points)), len(points) // 500)
    blocks = [Block(indices, points[indices], weights[indices]) for indices in chunks]
    nodes, root = density_sums.build_box_tree(blocks, np.arange(len(blocks)) // 8)
    density_sums.add_density_sums(root, root)
    return root.settle()[np.argsort(nodes)]


@pytest.mark.parametrize("nb_axes", [3, 4])
def test_sums_match_brute_force_with_outlier(nb_axes):
    points, weights = strip(16_000, nb_axes)
    points[0, 0] = -5
    dist = brute_force.pairwise_distances(points[::100], points)
    expected = np.where(dist > 0, dist, np.inf) ** -nb_axes @ weights
    assert compute_density_sums(points, weights)[::100] == pytest.approx(
        expected, rel=1e-10
    )


def test_pair_count_scales_near_linearly(monkeypatch):
    counts = []
    original_add_pairs = density_sums._add_pairs

    def count_pairs(a, b, gap, rounded):
        counts[-1] += len(a.points) * len(b.points)
        original_add_pairs(a, b, gap, rounded)

    monkeypatch.setattr(density_sums, "_add_pairs", count_pairs)
    for size in (16_000, 64_000):
        counts.append(0)
        compute_density_sums(*strip(size, 4))
    assert counts[1] < 5 * counts[0]


@pytest.mark.parametrize("nb_axes", [3, 4])
def test_dense_boxes_one_width_apart_skip_pairwise_computation(nb_axes, monkeypatch):
    rng, size = np.random.default_rng(3), 2000
    points = np.zeros((2, size, nb_axes))
    weights = rng.integers(4, size=(2, size)).astype(float)
    points[:, :, :3] = rng.random((2, size, 3))
    points[1, :, 0] += 2
    boxes = [density_sums.Box(*box, np.zeros(size), []) for box in zip(points, weights)]
    monkeypatch.delattr(density_sums, "_add_pairs")
    density_sums.add_density_sums(*boxes)
    for box, other in (boxes, boxes[::-1]):
        expected = (
            brute_force.pairwise_distances(box.points[::10], other.points) ** -nb_axes
            @ other.copies
        )
        assert box.settle()[::10] == pytest.approx(expected, rel=1e-10)
