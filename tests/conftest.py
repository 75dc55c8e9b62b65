"""Shared fixtures for the local Spark session and test data directories."""

import os

import pytest

from cohortloom import runtime
from cohortloom.operators import (
    dbcv,
    dbscan,
    graph,
    joins,
    reach_trees,
    spatial,
    validity,
)
from cohortloom.session import build_session
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Path to a generated dataset with about 3,500 orders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_folder():
    """Path to a generated dataset with about 350 orders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def worked_folder(tmp_path_factory):
    """Path to a six-order dataset with hand-computed expected results."""
    return shops.write_shop(tmp_path_factory.mktemp("worked"), shops.EXAMPLE_SHOP)


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    """Path to a dataset with hot keys, duplicate rows, nulls, refunds and orphaned foreign keys."""
    return shops.write_shop(tmp_path_factory.mktemp("messy"), shops.messy())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Path to a dataset in which every table has its schema but no rows."""
    return shops.write_shop(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the size thresholds so that a few hundred rows exercise the large-scale code paths."""
    monkeypatch.setattr(spatial, "BLOCK_SIZE", 24)
    monkeypatch.setattr(spatial, "FANOUT", 6)
    monkeypatch.setattr(spatial, "SAMPLE_SIZE", 96)
    monkeypatch.setattr(spatial, "VISITORS_PER_GROUP", 40)
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 150)
    monkeypatch.setattr(dbscan, "DIRECT_COMPARISONS", 0)
    monkeypatch.setattr(dbcv, "BLOCKS_PER_BAND", 2)
    monkeypatch.setattr(reach_trees, "NB_SCOUTS", 6)
    monkeypatch.setattr(reach_trees, "NODES_PER_TASK", 48)
    monkeypatch.setattr(validity, "LISTED_CENTRES", 2)
    monkeypatch.setattr(joins, "LEAST_ROWS_PER_SALT", 1)
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 8)


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request):
    """Run a test once with the default limits and once with ``tiny_limits``."""
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")
