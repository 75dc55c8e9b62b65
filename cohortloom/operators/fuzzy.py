"""Convert neighbour distances into the fuzzy similarity graph that a UMAP layout preserves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.geometry import reshape_to_matrix
from cohortloom.runtime import materialize

NEGLIGIBLE_WEIGHT = 1e-9


def compute_membership_weights(dist: np.ndarray) -> np.ndarray:
    """Compute directed weights for rows of ``m`` distances, summing to ``log2(m + 1)`` per row.

    Weights decay exponentially beyond the nearest distinct neighbour. Their sum is convex in the
    decay rate, so Newton's method converges from 0 without overshooting. If the nearest neighbours
    alone reach the target, they get weight 1 and all others get 0.
    """
    target = np.log2(dist.shape[1] + 1)
    nearest_dist = np.min(dist, axis=1, where=dist > 0, initial=np.inf, keepdims=True)
    excess = np.maximum(dist - nearest_dist, 0)
    weights = (excess == 0).astype(float)
    decay_rate = np.zeros(len(dist))
    active_rows = np.flatnonzero(weights.sum(axis=1) < target)
    while len(active_rows):
        active_excess = excess[active_rows]
        weights[active_rows] = decayed = np.exp(
            -active_excess * decay_rate[active_rows, None]
        )
        residual = decayed.sum(axis=1) - target
        decay_rate[active_rows] += residual / (active_excess * decayed).sum(axis=1)
        active_rows = active_rows[residual > 1e-13]
    return np.where(weights < NEGLIGIBLE_WEIGHT, 0, weights)


def _build_edge_batch(lists: pa.RecordBatch) -> pa.RecordBatch:
    """Build undirected edges, marked ``is_final`` if both endpoints' lists are in this batch."""
    src, dst = lists["src"], lists["dst"].flatten()
    weights = compute_membership_weights(
        reshape_to_matrix(lists["dist"].flatten(), len(lists))
    )
    keys = pc.unique(pa.concat_arrays([src, dst])).sort()
    src_idx, dst_idx = (
        pc.index_in(ids, keys).to_numpy().astype(np.int64) for ids in (src, dst)
    )
    has_list = np.isin(np.arange(len(keys)), src_idx)
    src_idx = src_idx.repeat(weights.shape[1])
    edge_keys = np.minimum(src_idx, dst_idx) * len(keys) + np.maximum(src_idx, dst_idx)
    _, first, inverse = np.unique(edge_keys, return_index=True, return_inverse=True)
    directed = np.zeros((2, len(first)))
    directed[(src_idx < dst_idx).astype(int), inverse] = weights.ravel()
    # Preserve input order so that repeated keys stay close together and compress well.
    first.sort()
    w_min = directed.min(axis=0)[inverse[first]]
    w_max = directed.max(axis=0)[inverse[first]]
    low_idx, high_idx = np.divmod(edge_keys[first], len(keys))
    return pa.record_batch(
        {
            "src": keys.take(low_idx),
            "dst": keys.take(high_idx),
            "weight": w_max + w_min * (1 - w_max),
            "is_final": has_list[low_idx] & has_list[high_idx],
        }
    )


def _build_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from map(_build_edge_batch, batches)


def build_fuzzy_graph(lists: DataFrame) -> DataFrame:
    """Return one ``weight`` per edge ``src < dst``: the probabilistic union of both directions.

    ``lists`` has ``src`` and equal-length ``neighbors`` arrays of ``dist`` and ``dst``. The lists
    of nearby points are co-located, so most edges are finalized within a batch and only the rest
    are shuffled.
    """
    schema = lists.selectExpr(
        "src", "src AS dst", "0D AS weight", "true AS is_final"
    ).schema
    lists = lists.select("src", "neighbors.dst", "neighbors.dist")
    edges = materialize(lists.mapInArrow(_build_edge_batches, schema.toNullable()))
    fuzzy_union = (
        "max(weight) + if(count(*) = 1, 0, min(weight) * (1 - max(weight))) AS weight"
    )
    cross_batch_edges = (
        edges.filter("NOT is_final").groupBy("src", "dst").agg(F.expr(fuzzy_union))
    )
    return edges.filter("is_final").drop("is_final").union(cross_batch_edges)
