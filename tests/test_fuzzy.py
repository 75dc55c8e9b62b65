"""Tests that fuzzy graph edges are resolved locally when both neighbour lists share a batch."""

import pyarrow as pa

from cohortloom.operators import fuzzy
from cohortloom.operators.neighbors import build_neighbor_lists
from cohortloom.runtime import materialize
from tests import clouds


def test_only_cross_batch_edges_require_shuffle():
    neighbor_lists = {
        "src": ["é", "b"],
        "dst": [["b", "Z"], ["é", "Z"]],
        "dist": [[1.0, 2.0], [1.0, 3.0]],
    }
    edges = (
        fuzzy._build_edge_batch(pa.record_batch(neighbor_lists))
        .drop_columns("weight")
        .to_pylist()
    )
    expected = [("Z", "b", False), ("Z", "é", False), ("b", "é", True)]
    assert sorted(tuple(edge.values()) for edge in edges) == expected


def test_graph_is_independent_of_partitioning(spark):
    neighbor_lists = materialize(
        build_neighbor_lists(
            clouds.create_points_df(spark, clouds.make_edge_case_points()),
            "id",
            clouds.FEATURE_COLUMNS,
            9,
        )
    )
    single_partition, multi_partition = (
        fuzzy.build_fuzzy_graph(neighbor_lists.repartition(n)).collect() for n in (1, 5)
    )
    assert sorted(single_partition) == sorted(multi_partition)
