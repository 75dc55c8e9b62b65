"""NumPy kernels for one DBCV *tile*: two bounded-size blocks, or one block paired with itself."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cohortloom.functions.geometry import pairwise_distances, bounding_box_distances

_MIN_GROUP_SIZE = 64
_INITIAL_CANDIDATES = 32


class Block(NamedTuple):
    """Points sorted by node ID. ``value`` holds each point's multiplicity or core distance."""

    nodes: np.ndarray
    points: np.ndarray
    value: np.ndarray

    def only(self, selection: slice | np.ndarray) -> Block:
        """Return a block containing only the selected points."""
        return Block(*(column[selection] for column in self))


class Edges(NamedTuple):
    """Undirected edges with ``src < dst``, ranked by ``(weight, src, dst)``."""

    weight: np.ndarray
    src: np.ndarray
    dst: np.ndarray

    @classmethod
    def between(cls, weight: np.ndarray, u: np.ndarray, v: np.ndarray) -> Edges:
        """Create edges from unordered endpoints."""
        return cls(weight, np.minimum(u, v), np.maximum(u, v))


def reachability(a: Block, b: Block) -> np.ndarray:
    """Compute pairwise mutual reachability: the maximum of the distance and both core distances."""
    distances = pairwise_distances(a.points, b.points)
    return np.maximum(
        np.maximum(distances, a.value[:, None], out=distances), b.value, out=distances
    )


def find_min_weight_edges(
    a: Block, b: Block, labels_a: np.ndarray, labels_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Edges]:
    """Find the minimum-weight edge from each component in ``a`` to a different component in ``b``.

    Returns the endpoints' row indices in ``a`` and in ``b``, followed by the edges.

    Ties between a point's edges go to the lowest node ID, so ``b`` is scanned in order and a
    point's search stops once its edge weight reaches its lower bound. Points on either side are
    pruned if their lower bound exceeds the component's best known edge weight.
    """
    labels, label_idx, sizes = np.unique(
        labels_a, return_inverse=True, return_counts=True
    )
    weight = np.full(len(label_idx), np.inf)
    best_target = np.zeros(len(label_idx), int)
    upper_bound = np.full(len(labels), np.inf)
    lower_bound_a = a.value.copy()

    def evaluate_candidates(
        rows: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = reachability(b.only(candidates), a.only(rows))
        np.putmask(distances, labels_b[candidates, None] == labels_a[rows], np.inf)
        min_weight = distances.min(axis=0)
        np.minimum.at(upper_bound, label_idx[rows], min_weight)
        return min_weight, candidates[distances.argmin(axis=0)]

    # Search each large component separately and batch all small ones together.
    groups = np.where(sizes[label_idx] >= _MIN_GROUP_SIZE, label_idx, -1)
    for group in np.unique(groups):
        rows = np.flatnonzero(groups == group)
        candidates = np.flatnonzero((labels_b != labels[group]) | (group < 0))
        if not len(candidates):
            continue
        lower_bound_b = np.maximum(
            b.value, bounding_box_distances(b.points, a.points[rows])
        )
        box_bound = np.maximum(
            bounding_box_distances(a.points[rows], b.points[candidates]),
            lower_bound_b[candidates].min(),
        )
        lower_bound_a[rows] = np.maximum(lower_bound_a[rows], box_bound)
        batch_size = _INITIAL_CANDIDATES
        evaluate_candidates(
            rows, candidates[np.argsort(lower_bound_b[candidates])[: batch_size // 2]]
        )
        while True:
            rows = rows[
                (lower_bound_a[rows] <= upper_bound[label_idx[rows]])
                & (lower_bound_a[rows] < weight[rows])
            ]
            candidates = candidates[
                lower_bound_b[candidates]
                <= upper_bound[label_idx[rows]].max(initial=-1)
            ]
            if not len(candidates):
                break
            min_weight, target = evaluate_candidates(rows, candidates[:batch_size])
            improved = min_weight < weight[rows]
            weight[rows[improved]], best_target[rows[improved]] = (
                min_weight[improved],
                target[improved],
            )
            candidates, batch_size = candidates[batch_size:], min(
                2 * batch_size, 8 * _INITIAL_CANDIDATES
            )

    best_rows = np.flatnonzero((weight < np.inf) & (weight == upper_bound[label_idx]))
    edges = Edges.between(
        weight[best_rows], a.nodes[best_rows], b.nodes[best_target[best_rows]]
    )
    order = np.lexsort(edges[::-1])
    first = order[np.unique(label_idx[best_rows[order]], return_index=True)[1]]
    return (
        best_rows[first],
        best_target[best_rows[first]],
        Edges(*(column[first] for column in edges)),
    )


def build_spanning_tree(block: Block) -> Edges:
    """Build a block's minimum spanning tree in linear memory using Prim's algorithm.

    Points added to the tree are swapped to the end of the arrays with their parent and edge weight.
    """
    nodes = block.nodes.copy()
    core_dists = block.value.copy()
    columns = block.points.T.copy()
    weights = np.full(len(nodes), np.inf)
    parents = nodes.copy()
    for last in range(len(nodes) - 1, 0, -1):
        dist = pairwise_distances(columns[None, :, last], columns[:, :last].T)[0]
        reach_dist = np.maximum(np.maximum(dist, core_dists[:last]), core_dists[last])
        candidates = np.flatnonzero(reach_dist <= weights[:last])
        improved = candidates[
            (reach_dist[candidates] < weights[candidates])
            | (nodes[last] < parents[candidates])
        ]
        weights[improved], parents[improved] = reach_dist[improved], nodes[last]
        min_indices = np.flatnonzero(weights[:last] == weights[:last].min())
        min_edges = Edges.between(
            weights[min_indices], nodes[min_indices], parents[min_indices]
        )
        next_idx = min_indices[np.lexsort(min_edges[::-1])[0]]
        for values in (nodes, core_dists, weights, parents, *columns):
            values[next_idx], values[last - 1] = values[last - 1], values[next_idx]
    return Edges.between(weights[:-1], nodes[:-1], parents[:-1])
