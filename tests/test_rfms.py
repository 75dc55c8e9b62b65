"""Tests for the RFMS rules against hand-calculated results for six orders."""

import logging

import pytest

from cohortloom.functions.dates import month_range
from cohortloom.plans import audit, customers, orders
from cohortloom.sources.schemas import ORDERS
from cohortloom.sources.tables import read_table, table_path
from tests import shops
from tests.compare import assert_rows
from tests.shops import at


def test_rfms_matches_worked_example(spark, worked_folder):
    expected = [
        # Order scores 4.25 and 4.33 round to 4.2 and 4.3, whose mean rounds up. Locations are tied.
        (
            "A",
            0,
            2,
            161.29,
            4.3,
            at("2018-01-09 23:00:00"),
            "01037",
            "rio de janeiro",
            "RJ",
        ),
        # With no payment, monetary falls back to the item total. The score 1.25 rounds half to even.
        (
            "B",
            40,
            1,
            24.5,
            1.2,
            at("2017-12-01 00:00:00"),
            "30100",
            "belo horizonte",
            "MG",
        ),
        # A zero payment is not treated as missing.
        ("C", 40, 1, 0.0, 1.0, at("2017-12-01 00:00:01"), "80010", "curitiba", "PR"),
        ("D", 0, 1, None, None, at("2018-01-10 01:00:00"), "40020", "salvador", "BA"),
        (None, 55, 0, 6.0, None, at("2017-11-15 12:00:00"), None, None, None),
    ]
    assert_rows(customers.customer_rfms(spark, worked_folder), expected, tolerance=0)


def test_cutoff_is_start_of_month(spark, worked_folder):
    cohorts_df = customers.baseline_cutoff(spark, worked_folder).select(
        "customer_unique_id", "cohort"
    )
    assert_rows(cohorts_df, [("A", "current"), ("B", "baseline"), ("C", "current")])


@pytest.mark.parametrize(
    "text", ["2017-13", "2017-1", "2017-12-01", "17-12", "2017-12\n", ""]
)
def test_malformed_cutoff_raises(spark, worked_folder, text):
    with pytest.raises(ValueError, match="YYYY-MM"):
        customers.baseline_cutoff(spark, worked_folder, text)


def test_excluded_customer_count_is_logged(spark, messy_folder, caplog):
    with caplog.at_level(logging.WARNING):
        customers.baseline_cutoff(spark, messy_folder)
    exclusion_filter = (
        "review_score IS NOT NULL AND (customer_unique_id IS NULL OR monetary IS NULL)"
    )
    assert caplog.messages[-1].endswith(
        f": {customers.customer_rfms(spark, messy_folder).filter(exclusion_filter).count()}"
    )


def test_lookup_ignores_unknown_and_duplicate_ids(spark, worked_folder):
    result_df = orders.order_lookup(
        spark, worked_folder, ["o1", "o3", "o1", "no-such-order"]
    )
    assert_rows(result_df, [("o1", 3, 109.29), ("o3", 3, 24.5)], tolerance=0)


def test_reconciliation_rounds_totals_to_whole_units_half_even(spark, worked_folder):
    assert_rows(
        audit.reconcile_mismatches(spark, worked_folder), [("o2", 50.0, 52.0, 2.0)]
    )


def test_recency_ignores_daylight_saving(spark, tmp_path):
    """Clocks in America/Sao_Paulo moved forward from 00:00 to 01:00 on 2017-10-15."""
    timestamps = ["2017-10-14 00:45:00", "2017-10-14 00:30:00", "2017-10-15 00:30:00"]
    order_rows = [
        shops.make_order(f"o{n}", "c1", at(timestamp))
        for n, timestamp in enumerate(timestamps)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    facts_df = orders.order_facts(
        session, shops.write_shop(tmp_path, {ORDERS: order_rows})
    )
    assert_rows(
        facts_df.select("order_id", "recency"), [("o0", 0), ("o1", 1), ("o2", 0)]
    )


def test_read_table_casts_to_declared_schema(spark, worked_folder, tmp_path):
    expected_df = read_table(spark, worked_folder, ORDERS)
    string_casts = [
        f"string({name}) AS {name}" for name in reversed(expected_df.columns)
    ]
    expected_df.selectExpr("1 AS extra", *string_casts).write.parquet(
        table_path(tmp_path, ORDERS)
    )
    assert_rows(read_table(spark, str(tmp_path), ORDERS), expected_df.collect())


def test_read_table_raises_on_missing_column(spark, worked_folder, tmp_path):
    incomplete_df = read_table(spark, worked_folder, ORDERS).drop("order_status")
    incomplete_df.write.parquet(table_path(tmp_path, ORDERS))
    with pytest.raises(
        ValueError, match="shop_orders lacks required columns: order_status"
    ):
        read_table(spark, str(tmp_path), ORDERS)


def test_month_range_crosses_year_boundary():
    assert month_range("2017-11", "2018-02") == [
        "2017-11",
        "2017-12",
        "2018-01",
        "2018-02",
    ]
