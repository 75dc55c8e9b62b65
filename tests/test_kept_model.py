"""Tests that saved models and baseline summaries remain valid for tables built months later."""

import json
import shutil

import pytest
from pyspark.sql import functions as F

from cohortloom.functions.dates import elapsed_days
from cohortloom.jobs.scoring import score_month
from cohortloom.models.segmentation import WITHOUT_LAYOUT, fit_at_cutoff
from cohortloom.operators.personas import ACTIONS
from cohortloom.operators.rfms import build_rfms
from cohortloom.runtime import materialize
from cohortloom.sources.schemas import CUSTOMER_KEY, PURCHASED_AT
from cohortloom.sources.tables import read_shop
from tests.compare import assert_rows
from tests.test_jobs import listing, run


@pytest.fixture(scope="module")
def kept(spark, sample_folder, tmp_path_factory):
    """Return a folder with a model fitted as of 2017-12-01 and the RFMS table from nine months later."""
    folder = tmp_path_factory.mktemp("kept")
    shop = read_shop(spark, sample_folder)
    snapshot = shop._replace(
        orders=shop.orders.filter(f"{PURCHASED_AT} <= '2017-12-01'"),
        reviews=shop.reviews.filter("review_answer_timestamp <= '2017-12-01'"),
    )
    model = fit_at_cutoff(materialize(build_rfms(snapshot)), "2017-12", WITHOUT_LAYOUT)
    assert model.origin == (
        "2017-12",
        str(snapshot.orders.agg(F.max(PURCHASED_AT)).first()[0]),
    )
    model.save(f"{folder}/model")
    build_rfms(shop).write.parquet(f"{folder}/rfms")
    return folder


def test_recency_rounds_down_before_and_after_origin(spark):
    offsets_df = spark.sql(
        "VALUES (-86401), (-86400), (-1), (0), (86399), (86400) AS gaps(seconds)"
    )
    origin = F.expr("TIMESTAMP_NTZ '2017-12-01 00:00:00'")
    days = elapsed_days(origin - F.make_dt_interval(secs="seconds"), origin)
    assert [row[0] for row in offsets_df.select(days).collect()] == [
        -2,
        -1,
        -1,
        0,
        0,
        1,
    ]


def test_scoring_preserves_unchanged_labels_and_other_partitions(spark, kept, tmp_path):
    model_files = listing(kept / "model")
    options = {"rfms": kept / "rfms", "model": kept / "model", "output": tmp_path}
    run("score", month="2018-09", **options)
    september_files = listing(tmp_path)
    run("score", month="2018-10", **options)
    assert (
        september_files.items() < listing(tmp_path).items()
        and listing(kept / "model") == model_files
    )

    labels_df = spark.read.parquet(f"{tmp_path}/monthly_labels/split_date=2018-10")
    baseline_df = spark.read.parquet(f"{kept}/model/baseline").select(
        CUSTOMER_KEY, "cluster"
    )
    unchanged_rows = (
        labels_df.filter("status = 'unchanged'")
        .select(CUSTOMER_KEY, "cluster")
        .collect()
    )
    assert (
        set(unchanged_rows) <= set(baseline_df.collect())
        and len(unchanged_rows) > 0.9 * baseline_df.count()
    )


@pytest.mark.parametrize("missing", ["split_date", "recency_from"])
def test_rejects_model_without_origin_metadata(spark, kept, tmp_path, missing):
    model_path = shutil.copytree(
        kept / "model", tmp_path / "model", ignore=shutil.ignore_patterns(".*")
    )
    metadata = json.loads((model_path / "model.json").read_text())
    del metadata[missing]
    (model_path / "model.json").write_text(json.dumps(metadata))
    with pytest.raises(ValueError, match="lacks its cutoff or the moment"):
        score_month(
            str(model_path),
            spark.read.parquet(f"{kept}/rfms"),
            str(tmp_path),
            "2018-01",
        )


def test_late_reviewers_get_a_segment_and_an_action(spark, kept, tmp_path):
    run("audiences", rfms=kept / "rfms", model=kept / "model", output=tmp_path)
    audiences_df = spark.read.parquet(f"{tmp_path}/audiences").filter(
        "cohort IN ('baseline', 'current')"
    )
    baseline_df = spark.read.parquet(f"{kept}/model/baseline")
    assert (
        audiences_df.filter("cohort = 'baseline'")
        .join(baseline_df, CUSTOMER_KEY, "left_anti")
        .count()
        > 0
    )
    assert audiences_df.filter("cluster IS NULL").count() == 0

    actions_path = tmp_path / "actions.json"
    actions_path.write_text(json.dumps({name: name.upper() for name in ACTIONS}))
    run("plan", rfms=kept / "rfms", output=tmp_path, actions=actions_path)
    plan_df = spark.read.json(f"{tmp_path}/action_plan").select("persona", "action")
    assert_rows(plan_df, [(name, name.upper()) for name in ACTIONS])
    actions_path.write_text(json.dumps(ACTIONS | {"Unassigned": " "}))
    with pytest.raises(ValueError, match="no action for Unassigned"):
        run("plan", rfms=kept / "rfms", output=tmp_path, actions=actions_path)


def test_advice_requires_matching_summary_but_no_baseline_rows(spark, kept, tmp_path):
    summaries_path = tmp_path / "summaries"
    current_path = f"{tmp_path}/later"
    run("summarize", rfms=kept / "rfms", summaries=summaries_path)
    spark.read.parquet(f"{kept}/rfms").filter(
        f"{PURCHASED_AT} > '2017-12-01'"
    ).write.parquet(current_path)
    run("advise", rfms=kept / "rfms", summaries=summaries_path, output=tmp_path / "all")
    run("advise", rfms=current_path, summaries=summaries_path, output=tmp_path / "few")
    with_baseline = spark.read.json(f"{tmp_path}/all/refresh_advice/2017-12").collect()
    assert len(with_baseline) == 9
    assert_rows(
        spark.read.json(f"{tmp_path}/few/refresh_advice/2017-12"), with_baseline
    )

    shutil.copytree(summaries_path / "2017-12", summaries_path / "2018-03")
    with pytest.raises(ValueError, match="summarizes the cutoff 2017-12"):
        run(
            "advise",
            rfms=current_path,
            summaries=summaries_path,
            output=tmp_path,
            split_date="2018-03",
        )
    with pytest.raises(SystemExit, match="No finished baseline summary"):
        run(
            "advise",
            rfms=current_path,
            summaries=summaries_path,
            output=tmp_path,
            split_date="2018-04",
        )
