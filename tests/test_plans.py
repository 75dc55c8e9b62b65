"""Tests for the physical plan properties that the library needs in order to scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cohortloom.operators.dbcv import dbcv
from cohortloom.operators.dbscan import dbscan
from cohortloom.operators.joins import salted_join
from cohortloom.operators.neighbors import build_neighbor_lists
from cohortloom.operators.validity import silhouette
from cohortloom.plans import customers, ingest, orders
from cohortloom.runtime import materialize
from tests import clouds
from tests.clouds import FEATURE_COLUMNS
from tests.compare import assert_rows


def plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def test_rfms_prunes_text_columns_and_avoids_python_udfs(spark, small_folder):
    physical_plan = plan(customers.customer_rfms(spark, small_folder))
    assert not re.search(
        "review_comment|product_id|Python|Arrow|Window|collect_list", physical_plan
    )


def test_filters_are_pushed_down(spark, small_folder):
    assert "EqualTo(order_status,processing)" in plan(
        orders.orders_in_status(spark, small_folder)
    )
    assert "In(order_id, [a,b])" in plan(
        orders.order_lookup(spark, small_folder, ["a", "b"])
    )
    assert "EqualTo(layout,shop_orders)" in plan(
        ingest.csv_scan_orders(spark, small_folder)
    )


def test_top_orders_avoids_global_sort(spark, small_folder):
    assert "TakeOrderedAndProject" in plan(orders.top_orders(spark, small_folder))


def test_distance_operators_use_only_equi_joins(spark, tiny_limits, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    points_df = materialize(
        clouds.create_points_df(spark, clouds.make_blobs(size=30)[0])
    )
    clustered_df = dbscan(points_df, "id", FEATURE_COLUMNS, 2.0)
    for result_df in (
        build_neighbor_lists(points_df, "id", FEATURE_COLUMNS, 5),
        silhouette(clustered_df, FEATURE_COLUMNS),
        dbcv(clustered_df, "id", FEATURE_COLUMNS),
    ):
        materialize(result_df)
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", "".join(plans))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_matches_plain_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, 4, nullif(id % 999, 5)) AS key"
    )
    lookup_df = session.range(0, 999, 2).selectExpr("id AS key", "-id AS found")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how=how)
    assert_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 15_000 / 2
