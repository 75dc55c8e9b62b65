"""Connected components of graphs with ``long`` node IDs.

Each pass uses joins to contract the graph by a constant factor, until the edge count is small
enough for a single task. The joins are salted because one hub may touch a third of all edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.joins import salted_join
from cohortloom.runtime import materialize, materialize_with_count

EDGES_PER_TASK = 200_000


def merge_labels(
    labels: np.ndarray, heads: np.ndarray, tails: np.ndarray
) -> np.ndarray:
    """Relabel the nodes connected by these edges with the minimum label in their component."""
    while (labels[heads] != labels[tails]).any():
        endpoint_labels = labels[heads], labels[tails]
        parent = np.arange(len(labels))
        np.minimum.at(
            parent, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]
    return labels


def _find_local_components(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["head"].to_numpy(), edges["tail"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    heads, tails = np.split(node_indices, 2)
    labels = merge_labels(np.arange(len(nodes)), heads, tails)
    return pa.table({"node": nodes, "component": nodes[labels]})


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their component IDs and drop self-loops."""
    joined = edges
    for endpoint, opposite in (("head", "tail"), ("tail", "head")):
        lookup = components.toDF(endpoint, f"new_{endpoint}")
        joined = salted_join(joined, lookup, [endpoint], opposite, keys_from=edges)
    ordered = {
        "head": F.least("new_head", "new_tail"),
        "tail": F.greatest("new_head", "new_tail"),
    }
    return (
        joined.withColumns(ordered).filter("head != tail").drop("new_head", "new_tail")
    )


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column edge table.

    A component is identified by one of its nodes. In each pass, every node merges into the
    neighbour with the lowest hash, unless its own hash is lowest (Boegeholz, Brand and Todor,
    ICDE 2020). Hashes vary with ``depth``, so chains also contract.
    """
    edges, nb_edges = materialize_with_count(edges.toDF("head", "tail"))
    if nb_edges <= EDGES_PER_TASK:
        return edges.groupBy().applyInArrow(
            _find_local_components, "node long, component long"
        )
    head, tail = (
        f"struct(xxhash64({c}, {depth}) AS draw, {c} AS node)" for c in edges.columns
    )
    leaders = materialize(
        edges.selectExpr(
            "explode(array(head, tail)) AS node", f"least({head}, {tail}) AS lowest"
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("leader"))
    )
    components = connected_components(
        _contract_edges(edges, leaders).distinct(), depth + 1
    )
    components = materialize(components).toDF("leader", "component")
    return salted_join(leaders, components, ["leader"], "node", "left").select(
        "node", F.coalesce("component", "leader").alias("component")
    )
