"""End-to-end tests for batch jobs: output, input validation, overwrites and recovery."""

import json
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from cohortloom.cli import main
from cohortloom.jobs.incremental import RfmsStore, split_deliveries_by_date
from cohortloom.models.segmentation import Segmentation
from cohortloom.operators.layout import AXES
from cohortloom.operators.rfms import split_cohorts
from cohortloom.plans.customers import CUSTOMER_RFMS_SQL, read_cohorts
from cohortloom.plans.feature_tables import RFMS_WITH_LAST_DELIVERY_SQL
from cohortloom.sources import keyed_table
from cohortloom.sources.schemas import CSV_ARCHIVE
from cohortloom.sources.tables import read_shop, table_path
from tests import brute_force
from tests.clouds import collect_matrix
from tests.compare import assert_rows, connect
from tests.crashes import crash_after_writing
from tests.deliveries import write_loose_files


def run(command, **options):
    arguments = [command]
    for name, value in options.items():
        arguments += [f"--{name.replace('_', '-')}", *str(value).split()]
    main(arguments)


def listing(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def deliveries(sample_folder):
    """Return the generated CSV files keyed by name, including one duplicated batch."""
    archive = pq.read_table(table_path(sample_folder, CSV_ARCHIVE)).to_pylist()
    files = {file["file_name"]: (file["layout"], file["content"]) for file in archive}
    return files | {f"resent/{name}": files[name] for name in sorted(files)[:5]}


@pytest.fixture(scope="module")
def inbox(deliveries, tmp_path_factory):
    return write_loose_files(tmp_path_factory.mktemp("inbox"), deliveries)


@pytest.fixture(scope="module")
def output(spark, inbox, tmp_path_factory):
    """Run the RFMS job, resume with the full pipeline and return the output folder."""
    folder = tmp_path_factory.mktemp("output")
    run("rfms", csv=inbox, output=folder)
    files_before = listing(folder)
    run("csv-to-segments", csv=inbox, output=folder)
    assert files_before.items() <= listing(folder).items()
    return str(folder)


def test_completed_run_is_skipped(inbox, output):
    files_before = listing(output)
    run("csv-to-segments", csv=inbox, output=output)
    assert listing(output) == files_before


def test_rejects_malformed_cutoff(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("segment", rfms=tmp_path, output=tmp_path, split_date="12/2017")
    assert "YYYY-MM" in capsys.readouterr().err


def test_rejects_partially_written_or_missing_input(spark, tmp_path):
    (tmp_path / "rfms" / "_temporary").mkdir(parents=True)
    with pytest.raises(SystemExit, match="half-written"):
        run("segment", rfms=tmp_path / "rfms", output=tmp_path / "out")
    with pytest.raises(SystemExit, match="nowhere does not exist"):
        run("segment", rfms=tmp_path / "nowhere", output=tmp_path / "out")


def test_predefined_query_is_resolved_by_name(spark, worked_folder, tmp_path, capsys):
    run(
        "query",
        name="orders_without_items",
        tables=worked_folder,
        save=tmp_path / "result",
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        [("o4", "canceled"), ("o5", "created")],
    )
    with pytest.raises(SystemExit):
        run("query", name="orders_without_luck", tables=worked_folder)
    assert "no query named" in capsys.readouterr().err


def test_model_rejects_missing_features(spark, small_folder):
    baseline, _ = read_cohorts(spark, small_folder)
    with pytest.raises(ValueError, match="lacks required columns: monetary"):
        Segmentation().fit(baseline.drop("monetary"))
    with pytest.raises(ValueError, match="missing or infinite"):
        Segmentation().fit(baseline.replace(1, None, "frequency"))


def test_audit_counts_match_flagged_orders(spark, messy_folder, tmp_path):
    run("audit", tables=messy_folder, output=tmp_path)
    report_df = spark.read.parquet(f"{tmp_path}/audit_report").select(
        "check_name", "nb_flagged"
    )
    flagged_df = spark.read.parquet(f"{tmp_path}/flagged_orders").distinct()
    assert_rows(flagged_df.groupBy("check_name").count(), report_df.collect())


def test_merge_delivery_recovers_from_crash_and_is_idempotent(
    spark, messy_folder, tmp_path
):
    store = RfmsStore(spark, str(tmp_path))
    shop = read_shop(spark, messy_folder)
    first, second, third = split_deliveries_by_date(shop, ["2018-01", "2018-05"])
    store.merge_delivery(*first)
    first_snapshot = store.read().collect()
    with crash_after_writing(keyed_table, "tallies/000000000002-changes"):
        store.merge_delivery(*second)
    assert_rows(store.read(), first_snapshot)
    with pytest.raises(ValueError, match="Delivery 2 was cut short"):
        store.merge_delivery(*third)
    with pytest.raises(ValueError, match="comes too late"):
        store.merge_delivery(0, shop)
    for delivery in (first, second, second, third, first):
        store.merge_delivery(*delivery)
    assert_rows(
        store.read(), connect(messy_folder).sql(RFMS_WITH_LAST_DELIVERY_SQL).fetchall()
    )
