"""Tests for DBSCAN and derived operators against a brute-force reference."""

import numpy as np
import pytest

from cohortloom.operators import dbscan as grid_dbscan
from cohortloom.operators.dbscan import (
    assign,
    dbscan,
    dbscan_at_radii,
    index_core_points,
    single_linkage,
)
from tests import brute_force, clouds
from tests.clouds import FEATURE_COLUMNS, key
from tests.compare import assert_rows


def collect_labels(result):
    return clouds.collect_matrix(result, ["cluster"]).ravel().tolist()


def test_every_radius_matches_brute_force(spark, any_limits):
    points = clouds.make_edge_case_points()
    radii = (0.1, 0.35, 0.59, 0.6, 1.1)
    result = dbscan_at_radii(
        clouds.create_points_df(spark, points), "id", FEATURE_COLUMNS, radii
    )
    expected = [
        (str(eps), key(row), int(label), bool(is_core))
        for eps in radii
        for row, (label, is_core) in enumerate(zip(*brute_force.dbscan(points, eps)))
    ]
    assert_rows(result.selectExpr("string(eps)", "id", "cluster", "is_core"), expected)


def test_dense_cells_merge_only_when_points_are_within_eps(spark, any_limits):
    """Use two pairs of diagonal segments with close bounding boxes: just within and just beyond eps."""
    diagonal = np.linspace(-0.2, 0.2, 41)[:, None] * [1, -1]
    segments = [
        diagonal,
        diagonal[::-1] + 0.424,
        diagonal + 8.4853,
        diagonal + 8.4853 + 0.426,
    ]
    points = np.vstack(segments)
    labels = collect_labels(
        dbscan(clouds.create_points_df(spark, points), "id", FEATURE_COLUMNS[:2], 0.6)
    )
    assert (
        labels
        == brute_force.dbscan(points, 0.6)[0].tolist()
        == [0] * 82 + [1] * 41 + [2] * 41
    )


def test_duplicates_add_weight_without_extra_comparisons(
    spark, tiny_limits, monkeypatch
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    counts = []
    original_comparisons = grid_dbscan._comparisons

    def count_comparisons(grid, pairs):
        counts[-1] += (comparisons_df := original_comparisons(grid, pairs)).count()
        return comparisons_df

    monkeypatch.setattr(grid_dbscan, "_comparisons", count_comparisons)
    base_points = np.random.default_rng(2).normal(0, 0.4, (150, 4))
    for nb_duplicates in (75, 750):
        counts.append(0)
        points = np.vstack(
            [base_points, np.full((1, 4), 0.1), np.zeros((nb_duplicates, 4))]
        )
        labels = collect_labels(
            dbscan(clouds.create_points_df(spark, points), "id", FEATURE_COLUMNS, 0.6)
        )
        assert labels == brute_force.dbscan(points, 0.6)[0].tolist()
    assert counts[0] == counts[1] > 0


def test_shared_border_point_gets_lowest_cluster_id(spark):
    line = np.array([[0, 0.1, 0.2, 0.3, 0.4, 0.95, 1.5, 1.6, 1.7, 1.8, 1.9, 10, 20]]).T
    result = dbscan(
        clouds.create_points_df(spark, line), "id", FEATURE_COLUMNS[:1], 0.6
    )
    assert collect_labels(result) == [0] * 6 + [1] * 5 + [-1] * 2


def test_long_chain_is_one_cluster(spark, tiny_limits):
    line = np.arange(1000)[:, None] / 10
    assert set(
        collect_labels(
            dbscan(clouds.create_points_df(spark, line), "id", FEATURE_COLUMNS[:1], 0.6)
        )
    ) == {0}


def test_radius_must_be_positive(spark):
    with pytest.raises(ValueError, match="radius"):
        dbscan(
            clouds.create_points_df(spark, clouds.make_edge_case_points()),
            "id",
            FEATURE_COLUMNS,
            0,
        )


def test_single_linkage(spark):
    points = clouds.make_edge_case_points()
    result = single_linkage(
        clouds.create_points_df(spark, points), "id", FEATURE_COLUMNS, 0.3
    )
    assert (
        collect_labels(result)
        == brute_force.dbscan(points, 0.3, min_samples=1)[0].tolist()
    )


def test_new_points_are_assigned_to_nearest_core_point(spark, any_limits):
    points = clouds.make_edge_case_points()
    labels, is_core = brute_force.dbscan(points, 0.35)
    new_points = np.vstack(
        [clouds.make_edge_case_points(seed=4), points + [0, 0, 0, 0.3]]
    )
    core_index = index_core_points(
        clouds.create_points_df(spark, points, cluster=labels, is_core=is_core),
        FEATURE_COLUMNS,
    )
    result = assign(
        core_index, clouds.create_points_df(spark, new_points), 0.35
    ).select("id", "cluster", "dist")
    expected = brute_force.assign(new_points, points[is_core], labels[is_core], 0.35)
    assert_rows(result, [(key(row), *match) for row, match in enumerate(expected)])


def test_all_points_are_noise_without_core_points(spark):
    points_df = clouds.create_points_df(spark, 5 * np.eye(4))
    labelled_df = dbscan(points_df, "id", FEATURE_COLUMNS, 0.6)
    assert collect_labels(labelled_df) == [-1] * 4
    assert (
        collect_labels(
            assign(index_core_points(labelled_df, FEATURE_COLUMNS), points_df, 0.6)
        )
        == [-1] * 4
    )
