"""Test that the digest index deduplicates texts across batches and restarts."""

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cohortloom.llm.exact_dedup import DigestIndex, text_digest
from cohortloom.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from tests.compare import assert_matches_sql, assert_rows
from tests.llm import corpora

ROWS = [(1, "a b"), (2, "a \t\v\f\r\nb"), (3, "ab      "), (4, "A b"), (5, "a b")]
ROWS += [(n, "hot") for n in range(100, 140)] + corpora.make_edge_case_rows()


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        digest = hashlib.sha256(b"".join((text or "").encode().split())).digest()
        groups[digest].append((doc_id, text))
    for digest, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), corpora.id_sort_key(row[0])))
        for rank, (doc_id, text) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest, text


def test_deduplicates_single_batch(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    expected = list(brute_force_exact_dedup(ROWS))
    docs = corpora.add_colliding_columns(
        corpora.create_docs_df(spark, ROWS), "digest", "kept"
    )
    assert_rows(index.add(docs), [row[:5] for row in expected])
    deduped = index.new_documents(docs)
    assert deduped.columns == docs.columns
    assert_rows(
        deduped.select("doc_id", "text"),
        [(row[0], row[5]) for row in expected if row[3]],
    )


def test_incremental_batches_are_deduplicated_idempotently(spark, tmp_path):
    path = str(tmp_path / "index")
    DigestIndex(spark, path, nb_buckets=2).add(
        corpora.create_docs_df(spark, [(7, "old"), (9, "new")])
    )
    reopened = DigestIndex(spark, path)
    assert reopened.add(corpora.create_docs_df(spark, [])).collect() == []
    batch = [
        (1, "o l d"),
        (9, "new"),
        (10, "new"),
        *((n, f"t{n}") for n in range(20, 40)),
    ]
    expected = [(1, 7, 1, False), (9, 9, 2, True), (10, 9, 2, False)]
    expected += [(n, n, 1, True) for n in range(20, 40)]
    for _ in range(2):
        assert_rows(
            reopened.add(corpora.create_docs_df(spark, batch)).drop("digest"), expected
        )

    files = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, files)) == 22
    assert all(digests == sorted(digests) for digests in files)
    with pytest.raises(ValueError, match="has 2 buckets"):
        DigestIndex(spark, path, nb_buckets=3)


def test_compaction_writes_one_file_per_bucket_and_preserves_digests(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "old"), nb_buckets=2)
    path = tmp_path / "new"
    for start in (0, 20):
        index.add(
            corpora.create_docs_df(
                spark, [(n, f"t{n}") for n in range(start, start + 20)]
            )
        )
    compacted = index.compacted(str(path), nb_buckets=3)
    files = [
        pq.read_table(file)["digest"].to_pylist() for file in path.rglob("*.parquet")
    ]
    assert len(files) == 3 and all(digests == sorted(digests) for digests in files)
    result = compacted.add(
        corpora.create_docs_df(spark, [(100 + n, f"t{n}") for n in range(41)])
    )
    assert_rows(result.select("keep_id"), [(n,) for n in [*range(40), 140]])
    with pytest.raises(FileExistsError):
        index.compacted(str(path))


def test_merge_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), nb_buckets=3)
    candidates = (
        spark.range(9).selectExpr("id AS text").select(text_digest().alias("digest"))
    )
    with index.table() as table:
        plan = corpora.plan(index.merge_join(candidates, table, "left_anti"))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_query_matches_reference_sql(spark, sample_folder):
    result = exact_copies(spark, sample_folder)
    assert_matches_sql(result, corpora.database(sample_folder), EXACT_DUPLICATES_SQL)
