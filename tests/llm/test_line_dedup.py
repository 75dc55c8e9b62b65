"""Duplicate lines are kept only in their first document, regardless of hash range partitioning."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm.line_dedup import drop_repeated_lines, pack_bitmap, unpack_bitmap
from cohortloom.llm.queries import REPEATED_LINES_SQL, repeated_lines
from tests.compare import assert_matches_sql, assert_rows
from tests.llm import corpora


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: corpora.id_sort_key(row[0])):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def test_drops_duplicate_lines_across_documents(spark):
    rows = [
        (2, "\tSHARED LINE \r\nshort\néééééééé9\nÉÉÉÉÉÉÉÉÉÉ\nshared line"),
        (1, "shared line\nshort\néééééééé9\néééééééééé\nshared line\n"),
        (3, "éééééééééé"),
    ]
    expected = [
        (1, rows[1][1], 6, 0),
        (2, "short\néééééééé9\nÉÉÉÉÉÉÉÉÉÉ", 5, 2),
        (3, "", 1, 1),
    ]
    assert_rows(drop_repeated_lines(corpora.create_docs_df(spark, rows)), expected)


def test_hot_key_spanning_partitions_and_batches(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    lines = ["a line that is everywhere"] * 40 + [
        corpora.generate_text(n, 3) for n in range(60)
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=6))) for n in range(150)
    ] + corpora.make_edge_case_rows()
    rows.append((-1, "\n".join(lines[:1] * 300)))
    result = drop_repeated_lines(
        corpora.add_colliding_columns(corpora.create_docs_df(spark, rows), "n_lines")
    )
    assert_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_line_dedup(rows),
    )
    assert corpora.colliding_columns_preserved(result.collect())


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["empty", "no long line"]
)
def test_no_eligible_lines(spark, rows):
    assert_rows(
        drop_repeated_lines(corpora.create_docs_df(spark, rows)),
        brute_force_line_dedup(rows),
    )


@settings(database=None, deadline=None)
@given(st.lists(st.booleans()).filter(lambda keep_mask: not all(keep_mask)))
def test_bitmap_round_trip(keep_mask):
    assert (
        unpack_bitmap(
            pack_bitmap(np.flatnonzero(~np.array(keep_mask))), len(keep_mask)
        ).tolist()
        == keep_mask
    )


def test_bitmap_is_compressed():
    assert len(pack_bitmap(np.arange(400_000, 800_000))) < 300


def test_query(spark, sample_folder):
    result = repeated_lines(spark, sample_folder)
    assert_matches_sql(result, corpora.database(sample_folder), REPEATED_LINES_SQL)
