"""CSV ingestion matches Python's built-in CSV reader."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cohortloom.jobs.ingest import QUARANTINE, run_ingest
from cohortloom.plans import ingest
from cohortloom.sources import csv_files
from cohortloom.sources.csv_records import parse_records
from cohortloom.sources.schemas import CSV_ARCHIVE, ORDERS, REVIEWS
from cohortloom.sources.tables import read_shop, table_path
from tests import brute_force
from tests.compare import assert_rows
from tests.deliveries import (
    FILES,
    CSV_HEADERS,
    get_accepted_rows,
    write_archive,
    write_loose_files,
)


@pytest.mark.parametrize("in_pieces", [False, True], ids=["whole", "in pieces"])
@pytest.mark.parametrize("deliver", [write_loose_files, write_archive])
def test_ingest(spark, tmp_path, monkeypatch, deliver, in_pieces):
    if in_pieces:
        monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 1)
        monkeypatch.setattr(csv_files, "LINES_PER_PIECE", 3)
        spark = spark.newSession()
        spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    output = str(tmp_path / "out")
    report = run_ingest(spark, deliver(tmp_path / "in"), output)

    parsed_files = {
        name: (file[0], *brute_force.read_csv(*file)) for name, file in FILES.items()
    }
    assert_rows(
        report.selectExpr("substring_index(file_name, '/', -2)", *report.columns[2:]),
        [
            (name, layout, len(rows), nb_rejected)
            for name, (layout, rows, nb_rejected) in parsed_files.items()
        ],
    )
    for layout, table in read_shop(spark, output).by_name().items():
        assert_rows(table, get_accepted_rows(FILES.values(), layout))
    quarantine = spark.read.parquet(table_path(output, QUARANTINE)).collect()
    assert Counter(row.reason for row in quarantine) == {
        "invalid order_purchase_timestamp": 4,
        "invalid order_approved_at": 1,
        "missing order_id": 1,
        "wrong number of fields": 4,
        "invalid payment_value": 6,
        "invalid payment_sequential": 4,
        "missing payment_sequential": 1,
        "header lacks a column": 1,
        "unknown layout": 2,
    }


def test_whole_file_and_chunked_reads_match_on_malformed_quotes(
    spark, tmp_path, monkeypatch
):
    # Synthetic malformed input: stray quotes, an unclosed quote, and random combinations of both.
    multiline_records = 'r1,o1,5,,"first\nsecond",,\n' * 40
    rng = random.Random(4)
    bodies = {
        "stray": f'r0,o0,5,my 5" screen,,,\n{multiline_records}',
        "unclosed": f'{multiline_records}r2,o2,1,"oops,,,\n' + 'r3,o3,2,"",,,\n' * 40,
        **{
            f"soup {n}": "".join(
                rng.choices(['"', '""', ',"', ",", "a", "\n", "\r\n"], k=400)
            )
            for n in range(8)
        },
    }
    header = "\n" * 7 + CSV_HEADERS[REVIEWS]
    files = {
        f"{name}/reviews.csv": (REVIEWS, f"{header}\n{body}")
        for name, body in bodies.items()
    }
    folder = write_loose_files(tmp_path, files)

    def parse_chunks(chunks):
        return parse_records(chunks).filter("cells IS NOT NULL OR reason IS NOT NULL")

    whole_file_rows = parse_chunks(csv_files.read_csv_folder(spark, folder)).collect()
    assert (
        sum("stray" in row.file_name and row.reason is None for row in whole_file_rows)
        == 41
    )
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 1)
    monkeypatch.setattr(csv_files, "LINES_PER_PIECE", 2)
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "600")
    chunks = csv_files.read_csv_folder(spark, folder)
    assert_rows(parse_chunks(chunks), whole_file_rows)
    max_length_df = chunks.filter("file_name NOT LIKE '%soup%'").selectExpr(
        "max(length(content))"
    )
    assert max_length_df.first()[0] < len(header) + 80


def test_report_includes_empty_files_and_paths_with_special_characters(spark, tmp_path):
    files = {
        "orders.csv": (ORDERS, ""),
        "a b%20[1]/payments{é}.csv": FILES["b/payments.csv"],
    }
    folder = write_loose_files(tmp_path / "in", files)
    report = run_ingest(spark, folder, str(tmp_path / "out"))
    assert_rows(report.select("nb_accepted", "nb_rejected"), [(0, 0), (0, 1)])
    files_df = csv_files.read_csv_files(spark, [f"{folder}/{name}" for name in files])
    assert_rows(
        files_df.select("file_id").distinct(), report.select("file_id").collect()
    )


def test_rerun_overwrites_outputs(spark, tmp_path):
    output = str(tmp_path / "out")
    run_ingest(spark, write_loose_files(tmp_path / "first"), output)
    second_input = write_loose_files(
        tmp_path / "second", {"orders.csv": FILES["b/orders.csv"]}
    )
    assert run_ingest(spark, second_input, output).count() == 1
    assert all(table.isEmpty() for table in read_shop(spark, output))


def test_queries_on_the_generated_archive(spark, sample_folder):
    parsed_files = [
        (
            file["file_id"],
            file["layout"],
            *brute_force.read_csv(file["layout"], file["content"]),
        )
        for file in pq.read_table(table_path(sample_folder, CSV_ARCHIVE)).to_pylist()
    ]
    expected_report = [
        (file_id, layout, len(rows), nb_rejected)
        for file_id, layout, rows, nb_rejected in parsed_files
    ]
    assert_rows(ingest.csv_ingest(spark, sample_folder), expected_report)
    for target_layout, scan in (
        (ORDERS, ingest.csv_scan_orders),
        (REVIEWS, ingest.csv_scan_reviews),
    ):
        records = [
            (file_id, *row)
            for file_id, layout, rows, _ in parsed_files
            if layout == target_layout
            for row in rows
        ]
        assert_rows(scan(spark, sample_folder), records)
