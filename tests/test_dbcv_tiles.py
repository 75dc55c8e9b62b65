"""The minimum-weight edge search between two blocks matches a brute-force all-pairs search."""

import numpy as np
import pytest

from cohortloom.operators import dbcv_tiles as tiles


@pytest.mark.parametrize("nb_parts", [2, 9, 1000])
@pytest.mark.parametrize("shift", [0, 0.7, 5])
def test_finds_min_weight_edge_per_component_with_pruning(monkeypatch, nb_parts, shift):
    rng, size = np.random.default_rng(4), 1000
    points = rng.random((2, size, 2)).round(1)
    core_distances = rng.uniform(0.3, 1, (2, size)).round(1)
    a = tiles.Block(2 * np.arange(size), points[0], core_distances[0] + shift)
    b = tiles.Block(2 * np.arange(size) + 1, points[1] + [shift, 0], core_distances[1])
    components = rng.permutation(size) % nb_parts
    weights = np.where(
        components[:, None] == components, np.inf, tiles.reachability(a, b)
    )
    expected = []
    for component in range(nb_parts):
        component_weights = weights[components == component]
        rows, columns = np.nonzero(component_weights == component_weights.min())
        endpoints = zip(a.nodes[components == component][rows], b.nodes[columns])
        expected.append(
            (component, component_weights.min(), *min(map(sorted, endpoints)))
        )

    pair_counts = []
    original_reachability = tiles.reachability

    def reachability_spy(left, right):
        pair_counts.append(len(left.nodes) * len(right.nodes))
        return original_reachability(left, right)

    monkeypatch.setattr(tiles, "reachability", reachability_spy)
    src_indices, dst_indices, edges = tiles.find_min_weight_edges(
        a, b, components, components
    )
    assert sorted(zip(components[src_indices], *edges)) == expected
    assert (weights[src_indices, dst_indices] == edges.weight).all()
    assert sum(pair_counts) < size**2 / 2
