"""Tests for materialized intermediate tables and KeyedTable upserts."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortloom.runtime import (
    run_concurrently,
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    get_shared_folder,
)
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.sources.storage import fingerprint
from tests.compare import assert_rows


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [inner_df] = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        [path] = {
            Path(uri.removeprefix("file:")).parent for uri in inner_df.inputFiles()
        }
        assert path.is_relative_to(
            os.path.normpath(get_shared_folder(spark).removeprefix("file:"))
        )
    assert not path.exists()
    assert outer_df.count() == 3


def test_cleanup_deletes_intermediate_tables_and_keeps_result(spark):
    intermediates = []

    def build():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].selectExpr("id + 1 AS id")

    result_df = materialize_with_cleanup(spark, build)
    assert not any(
        Path(uri.removeprefix("file:")).exists()
        for uri in intermediates[0].inputFiles()
    )
    assert_rows(result_df, [(1,), (2,), (3,)])


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_returns_latest_committed_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"], compact_after=2, nb_buckets=1)

    def create_df(values):
        return spark.sql(f"VALUES {values} AS rows(name, amount)")

    assert table.last_version() is None
    table.upsert(0, create_df("('a', 1), ('b', 1), (NULL, 1)"))
    table.upsert(1, create_df("('a', 9), ('replaced by the replay', 9)"))
    table.upsert(1, create_df("('a', 2), (NULL, 2)"))
    assert_rows(table.upsert(2, create_df("('c', 3)")), [("c", 3)])
    table.upsert(5, create_df("('a', 4)"))
    create_df("('half-written', 0)").write.parquet(
        f"{tmp_path}/000000000006-changes/bucket=0"
    )

    assert table.last_version() == 5
    assert_rows(table.read(), [("a", 4, 5), ("b", 1, 0), ("c", 3, 2), (None, 2, 1)])
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) == 2
    lookup_df = create_df("('a', 0), (NULL, 0), ('unknown', 0)")
    assert_rows(
        table.look_up(lookup_df.select("name"), 5, like=lookup_df),
        [("a", 2), (None, 2)],
    )


def test_small_batches_read_and_compact_only_affected_bucket(spark, tmp_path):
    def get_input_folders(df):
        return {Path(uri).parts[-3:-1] for uri in df.inputFiles()}

    initial_df = spark.range(200).selectExpr("id", "0 AS amount")
    KeyedTable(spark, str(tmp_path), ["id"], nb_buckets=5).upsert(0, initial_df)
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    keys_df = spark.range(7, 8)
    table.upsert(1, keys_df.selectExpr("id", "1 AS amount"))
    assert (
        len(
            {
                bucket
                for _, bucket in get_input_folders(
                    table.look_up(keys_df, 2, initial_df)
                )
            }
        )
        == 1
    )
    table.upsert(2, keys_df.selectExpr("id", "2 AS amount"))
    versions = sorted(
        int(version[:12]) for version, _ in get_input_folders(table.read())
    )
    assert versions == [0, 0, 0, 0, 2]
    assert_rows(table.read(), [(n, 2 * (n == 7), 2 * (n == 7)) for n in range(200)])


def test_fingerprint_detects_same_size_edit_in_subfolder(spark, tmp_path):
    csv_path = tmp_path / "drop" / "payments.csv"
    csv_path.parent.mkdir()
    csv_path.write_text("10.00")
    os.utime(csv_path, (0, 1000))
    original_fingerprint = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == original_fingerprint
    csv_path.write_text("99.00")
    assert fingerprint(spark, str(tmp_path)) != original_fingerprint
