"""Tests for cluster validity metrics against brute-force reference implementations."""

import numpy as np
import pytest

from cohortloom.operators.dbcv import dbcv, estimate_dbcv
from cohortloom.operators.validity import (
    adjusted_rand_index,
    silhouette,
    summarize_clusters,
)
from tests import brute_force, clouds
from tests.clouds import FEATURE_COLUMNS
from tests.compare import assert_rows

POINTS = clouds.make_edge_case_points()
LABELINGS = {
    "with noise": brute_force.dbscan(POINTS, 0.45)[0],
    "with lone points": brute_force.dbscan(POINTS, 0.5, min_samples=1)[0],
    "arbitrary": np.arange(len(POINTS)) % 2 * 5,
    "one cluster": np.where(POINTS[:, 0] < 3, 0, -1),
    "only noise": np.full(len(POINTS), -1),
}


@pytest.fixture(scope="module")
def labelled(spark):
    names = np.repeat(list(LABELINGS), len(POINTS))
    labels = np.concatenate(list(LABELINGS.values()))
    return clouds.create_points_df(
        spark, np.tile(POINTS, (len(LABELINGS), 1)), name=names, cluster=labels
    )


def compute_expected_scores(score_fn):
    return [
        (name, *row)
        for name, labels in LABELINGS.items()
        for row in score_fn(POINTS, labels)
    ]


def test_dbcv(labelled, any_limits):
    assert_rows(
        dbcv(labelled, "id", FEATURE_COLUMNS, ["name"]),
        compute_expected_scores(brute_force.dbcv),
    )


def test_silhouette(labelled, any_limits):
    assert_rows(
        silhouette(labelled, FEATURE_COLUMNS, ["name"]),
        compute_expected_scores(brute_force.silhouette),
    )


def test_dbcv_estimate_approximates_exact_score_on_synthetic_clusters(spark):
    points, labels = clouds.make_blobs()
    rows = estimate_dbcv(
        clouds.create_points_df(spark, points, cluster=labels),
        "id",
        FEATURE_COLUMNS,
        120,
    ).collect()
    assert [row.nb_customers for row in rows] == [200] * 3
    assert all(60 < row.nb_sampled <= 120 for row in rows)
    assert rows[0].dbcv_score == pytest.approx(
        brute_force.dbcv(points, labels)[0][-1], abs=0.05
    )


def test_dbcv_estimate_is_exact_when_sample_covers_all_distinct_points(labelled):
    estimate_df = estimate_dbcv(labelled, "id", FEATURE_COLUMNS, 300, by=["name"])
    assert_rows(
        estimate_df.drop("nb_sampled"), compute_expected_scores(brute_force.dbcv)
    )


def test_adjusted_rand_index(labelled):
    label_pairs_df = labelled.selectExpr(
        "*", "if(name = 'only noise', 7, floor(a / 3)) AS other"
    )
    other_labels = np.floor(POINTS[:, 0] / 3)
    expected = {
        name: brute_force.adjusted_rand_index(labels, other_labels)
        for name, labels in LABELINGS.items()
    }
    result_df = adjusted_rand_index(label_pairs_df, "cluster", "other", ["name"])
    assert_rows(result_df, (expected | {"only noise": 1.0}).items())


def test_cluster_summary_reports_counts_and_proportions(spark):
    labels_df = spark.createDataFrame(
        [(c,) for c in [0] * 6 + [1] * 5 + [-1] * 2], "cluster long"
    )
    assert_rows(summarize_clusters(labels_df), [(13, 2, 2, 6, 2 / 13, 11 / 13)])
    assert_rows(summarize_clusters(labels_df.limit(0)), [(0, 0, 0, 0, None, None)])
