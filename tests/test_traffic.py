"""Tests that neighbor lists are not shuffled or written, as they are 50x the size of their points."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cohortloom.operators import neighbors, spatial
from cohortloom.operators.fuzzy import build_fuzzy_graph
from cohortloom.operators.layout import LayoutSettings, embed
from cohortloom.operators.neighbors import build_neighbor_lists, explode_neighbor_lists
from cohortloom.operators.projection import FrozenLayout
from cohortloom.runtime import materialize
from tests import clouds
from tests.clouds import FEATURE_COLUMNS
from tests.test_plans import plan

SETTINGS = LayoutSettings(n_neighbors=6, n_epochs=20, n_sweeps=1)


@pytest.fixture
def points(spark, tiny_limits):
    return materialize(clouds.create_points_df(spark, clouds.make_blobs(size=30)[0]))


@pytest.fixture
def moved(monkeypatch):
    """Record the names of all columns that are shuffled or written to Parquet."""
    column_names = set()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan(writer._df))
        column_names.update(
            writer._df.columns, re.findall(r"(\w+)#", "".join(exchange_inputs))
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return column_names


def test_layout_does_not_shuffle_or_write_edge_rows(points, moved):
    embed(points, FEATURE_COLUMNS, SETTINGS)
    assert "_lane" in moved and not {"neighbors", "tail"} & moved


def test_fuzzy_graph_does_not_shuffle_or_write_neighbor_lists(points, moved):
    materialize(
        build_fuzzy_graph(build_neighbor_lists(points, "id", FEATURE_COLUMNS, 5))
    )
    assert "_lane" in moved and "neighbors" not in moved


def test_projection_does_not_shuffle_or_write_neighbor_lists(points, moved):
    embedded_df = points.selectExpr("*", "a AS x", "b AS y", "c AS z")
    FrozenLayout.of(embedded_df, FEATURE_COLUMNS, SETTINGS).project(points)
    assert "_lane" in moved and "neighbors" not in moved


def test_approximate_graph_does_not_shuffle_or_write_neighbor_lists(points, moved):
    materialize(
        explode_neighbor_lists(
            build_neighbor_lists(points, "id", FEATURE_COLUMNS, 5, exact=False)
        )
    )
    assert "_lane" in moved and "neighbors" not in moved


def test_exact_graph_does_not_shuffle_or_write_neighbor_lists(points, moved):
    materialize(
        explode_neighbor_lists(build_neighbor_lists(points, "id", FEATURE_COLUMNS, 5))
    )
    assert "_lane" in moved and "neighbors" not in moved


@pytest.fixture
def handled(monkeypatch):
    """Record the names of all columns in the physical plan of each Parquet write."""
    column_names = set()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        column_names.update(re.findall(r"(\w+)#", plan(writer._df)))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return column_names


def test_projection_builds_and_consumes_neighbor_lists_in_same_task(
    points, handled, monkeypatch
):
    layout = FrozenLayout.of(
        points.selectExpr("*", "a AS x", "b AS y", "c AS z"), FEATURE_COLUMNS, SETTINGS
    )
    expected = sorted(layout.project(points).collect())
    assert "_lane" in handled and "neighbors" not in handled
    monkeypatch.setattr(neighbors, "BLOCKS_PER_GROUP", 1)
    assert sorted(layout.project(points).collect()) == expected
    assert "neighbors" in handled


def test_layout_builds_and_consumes_neighbor_lists_in_same_task(points, handled):
    embed(points, FEATURE_COLUMNS, SETTINGS)
    assert "_lane" in handled and "neighbors" not in handled


@pytest.mark.parametrize("exact", [False, True])
def test_materialized_graph_has_low_key_cardinality_per_file(spark, monkeypatch, exact):
    monkeypatch.setattr(spatial, "BLOCK_SIZE", 16)
    nb_points = 32 * spatial.BLOCK_SIZE * spark.sparkContext.defaultParallelism
    points_df = clouds.create_points_df(
        spark, np.outer(np.arange(nb_points), [1.0, 0, 0, 0])
    )
    edges_df = materialize(
        explode_neighbor_lists(
            build_neighbor_lists(points_df, "id", FEATURE_COLUMNS, 2, exact)
        )
    )
    key_counts_df = edges_df.groupBy(F.col("_metadata.file_name")).agg(
        F.count_distinct("dst").alias("nb")
    )
    assert edges_df.count() == 2 * nb_points
    # A 1 MB Parquet dictionary page fits the 32-character keys of 28 default-size blocks.
    assert max(row.nb for row in key_counts_df.collect()) <= 28 * spatial.BLOCK_SIZE
