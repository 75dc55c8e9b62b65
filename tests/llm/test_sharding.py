"""Sharding shuffles rows deterministically into balanced shards without losing any."""

import zlib
from functools import reduce

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.queries import shard_documents
from cohortloom.llm.sharding import assign_shards, permuted, read_shard, write_shards
from tests.compare import assert_rows
from tests.llm import corpora


def compute_expected_shard_positions(nb_rows, nb_shards):
    return [
        (position % nb_shards, position // nb_shards) for position in range(nb_rows)
    ]


def test_permutation_is_bijective_for_each_size(spark):
    sizes = [1, 2, 3, 5, 16, 17, 26, 1025]
    permuted_dfs = (
        spark.range(0, size, 1, 1).select(
            F.lit(size), permuted(F.col("id"), size, seed=7)
        )
        for size in sizes
    )
    assert_rows(
        reduce(DataFrame.union, permuted_dfs), [(s, n) for s in sizes for n in range(s)]
    )


def test_permutation_is_uncorrelated_across_adjacent_ids_and_seeds(spark):
    permuted_df = spark.range(5000).select(
        "id", *(permuted(F.col("id"), 5000, s) for s in (0, 1))
    )
    ids, first, second = np.array(permuted_df.collect()).T
    correlations = np.corrcoef([ids, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_edge_case_rows_are_sharded_independently_of_partitioning(spark):
    rows = corpora.make_edge_case_rows() + [(7, "again")] * 20
    sharded, resharded = (
        assign_shards(
            corpora.add_colliding_columns(
                corpora.create_docs_df(spark, input_rows, nb_partitions), "shard"
            ),
            4,
        )
        for input_rows, nb_partitions in ((rows, 3), (rows[::-1], 5))
    )
    assert_rows(
        sharded.select("shard", "slot"), compute_expected_shard_positions(len(rows), 4)
    )
    assert_rows(sharded.select("doc_id", "text"), rows)
    assert corpora.colliding_columns_preserved(result := sharded.collect())
    assert_rows(resharded, result)


def test_shard_positions_derive_from_unique_key_order(spark):
    ids = [-5, 0, 3, 10**15, None]
    sharded = assign_shards(
        corpora.add_colliding_columns(
            corpora.create_docs_df(spark, [(n, "t") for n in ids])
        ),
        2,
        3,
    )
    positions = spark.range(0, 5, 1, 1).select(permuted(F.col("id"), 5, 3)).collect()
    expected = [(doc_id, p % 2, p // 2) for doc_id, (p,) in zip(ids, positions)]
    assert_rows(sharded.select("doc_id", "shard", "slot"), expected)


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(corpora.create_docs_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(corpora.create_docs_df(spark, []), 0)


def test_read_shard_resumes_in_slot_order(spark, tmp_path):
    sharded = assign_shards(
        corpora.create_docs_df(spark, [(n, f"t{n}") for n in range(50)]), 3
    )
    path = str(tmp_path / "shards")
    write_shards(sharded, path, rows_per_file=10)
    expected = sharded.filter("shard = 1 AND slot >= 4").orderBy("slot").collect()
    assert (
        read_shard(spark, path, 1, from_slot=4).select(sharded.columns).collect()
        == expected
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 6
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded, path)


def test_query(spark, small_folder):
    result = shard_documents(spark, small_folder)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in corpora.read_parquet_rows(small_folder)
    }
    expected = [
        (n, len(text) + 16, zlib.crc32(text), "rows", None) for n, text in texts.items()
    ]
    assert_rows(result.drop("shard", "slot"), expected)
    assert_rows(
        result.select("shard", "slot"), compute_expected_shard_positions(len(texts), 40)
    )
    assert "Python" not in corpora.plan(result)
