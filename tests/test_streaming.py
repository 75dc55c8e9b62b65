"""Tests that each streaming query matches its batch equivalent, even after a crash and restart."""

import pyarrow.parquet as pq

from cohortloom.jobs import ingest as ingest_job
from cohortloom.models.segmentation import ModelOrigin, Segmentation, Settings
from cohortloom.operators import audit
from cohortloom.plans.customers import CUSTOMER_RFMS_SQL, read_cohorts
from cohortloom.plans.orders import ORDER_REVIEW_SCORE_SQL
from cohortloom.sources import keyed_table
from cohortloom.sources.schemas import ITEMS, ORDERS, PAYMENTS, CUSTOMER_KEY, REVIEWS
from cohortloom.sources.tables import read_shop
from cohortloom.streaming import customers, ingest, orders
from cohortloom.streaming.feeds import stream_csv_paths, read_table_stream
from tests import brute_force, shops
from tests.compare import assert_matches_sql, assert_rows, connect
from tests.crashes import crash_after_writing
from tests.deliveries import FILES, get_accepted_rows, write_loose_files

MESSY_SHOP = shops.messy()


def create_table_stream(spark, tmp_path, table_name, nb_files=2):
    """Split a MESSY_SHOP table round-robin into files and stream one file per micro-batch."""
    input_dir = tmp_path / table_name
    input_dir.mkdir()
    for file_index in range(nb_files):
        rows = MESSY_SHOP[table_name][file_index::nb_files]
        pq.write_table(
            shops.create_arrow_table(table_name, rows),
            input_dir / f"{file_index}.parquet",
        )
    return read_table_stream(spark, str(input_dir), table_name, files_per_batch=1)


def run_with_crash(start_query, module=keyed_table, path_end="1-changes"):
    with crash_after_writing(module, path_end):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_review_scores(spark, messy_folder, tmp_path):
    reviews = create_table_stream(spark, tmp_path, REVIEWS, 3)
    output = str(tmp_path / "out")
    run_with_crash(lambda: orders.start_review_scores(reviews, output))
    latest_sql = "SELECT order_id, max(review_answer_timestamp) AS last_answered_at FROM order_reviews"
    expected_sql = f"FROM ({ORDER_REVIEW_SCORE_SQL}) JOIN ({latest_sql} GROUP BY 1) USING (order_id)"
    assert_matches_sql(
        orders.read_orders(spark, output), connect(messy_folder), expected_sql
    )


def test_reconciliation(spark, messy_folder, tmp_path):
    items = create_table_stream(spark, tmp_path, ITEMS, 3)
    payments = create_table_stream(spark, tmp_path, PAYMENTS, 2)
    shop = read_shop(spark, messy_folder)
    output = str(tmp_path / "out")
    run_with_crash(lambda: orders.start_reconciliation(items, payments, output))
    expected = audit.reconcile_order_totals(shop.items, shop.payments).collect()
    assert {row.verdict for row in expected} == {
        "agree",
        "disagree",
        "items_only",
        "payments_only",
    }
    actual_df = orders.read_orders(spark, output).selectExpr(
        "order_id",
        "items_amount::DECIMAL(18, 2)",
        "payment_amount::DECIMAL(18, 2)",
        "verdict",
    )
    assert_rows(actual_df, expected)


def test_rfms_with_batches_too_large_to_broadcast(
    spark, messy_folder, tmp_path, tiny_limits
):
    shop = read_shop(spark, messy_folder)._replace(
        orders=create_table_stream(spark, tmp_path, ORDERS, 3)
    )
    output = str(tmp_path / "out")
    run_with_crash(lambda: customers.start_rfms(shop, output))
    assert_matches_sql(
        customers.read_rfms(spark, output), connect(messy_folder), CUSTOMER_RFMS_SQL
    )


def test_cluster_assignment(spark, messy_folder, tmp_path):
    baseline_df, current_df = read_cohorts(spark, messy_folder)
    model_path = str(tmp_path / "model")
    output = str(tmp_path / "out")
    origin = ModelOrigin("2017-12", str(max(order[3] for order in MESSY_SHOP[ORDERS])))
    model = (
        Segmentation(Settings(layout=None, eps=0.5), origin)
        .fit(baseline_df)
        .save(model_path)
    )
    shop = read_shop(spark, messy_folder)._replace(
        orders=create_table_stream(spark, tmp_path, ORDERS)
    )
    run_with_crash(
        lambda: customers.start_assignment(shop, model_path, output),
        path_end="persons/000000000001-changes",
    )
    labels_df = model.assign(model.place(current_df)).select(CUSTOMER_KEY, "cluster")
    expected = (
        current_df.select(CUSTOMER_KEY, "frequency", "monetary")
        .join(labels_df, CUSTOMER_KEY)
        .collect()
    )
    assert len({row.cluster for row in expected}) > 1
    assert_rows(customers.read_assignments(spark, output), expected)


def test_ingest(spark, tmp_path):
    path_stream = stream_csv_paths(
        spark, write_loose_files(tmp_path / "inbox"), files_per_batch=3
    )
    output = str(tmp_path / "out")
    run_with_crash(
        lambda: ingest.start_ingest(path_stream, output), ingest_job, "batch=1"
    )
    expected = []
    for layout in {layout for layout, _ in FILES.values()}:
        files = [file for file in FILES.values() if file[0] == layout]
        rows, nb_rejected = get_accepted_rows(files, layout), sum(
            brute_force.read_csv(*f)[1] for f in files
        )
        expected.append(
            (layout, len(files), len(rows), nb_rejected, len({row[0] for row in rows}))
        )
    assert_rows(ingest.summarize_ingest(spark, output), expected)
