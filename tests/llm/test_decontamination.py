"""Test that segment-based benchmark matching agrees with a full edit distance matrix."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortloom.llm import decontamination
from cohortloom.llm.decontamination import (
    MatchConfig,
    find_best_match_end,
    drop_contaminated,
    find_benchmark_items,
)
from cohortloom.llm.queries import benchmark_leaks
from tests.compare import assert_rows
from tests.llm import corpora


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def substring_edit_distances(pattern, text):
    """Return the pattern's minimum edit distance to a substring ending at each text position."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev[j] + (text_token != pattern_token),
                    prev[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def benchmark(spark, rows):
    return corpora.create_docs_df(spark, rows, id_name="item_id")


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 2))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = substring_edit_distances(pattern, text)
    assert find_best_match_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(("error_rate", "block_bytes"), [(0.2, 1000), (0, 1 << 20)])
def test_finds_edited_items_within_error_rate(
    spark, monkeypatch, error_rate, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    items = [corpora.generate_text(500 + n, n) for n in (6, 10, 15, 24, 70)] + [
        "ba ke " * 6,
        "ba " * 9,
    ]
    texts = []
    for n in range(120):
        item = rng.choice(items)
        edited_item = corpora.apply_random_edits(
            rng, item, rng.randint(0, len(item.split()) // 3)
        )
        texts.append(
            f"{corpora.generate_text(n, n % 7)} {edited_item} {corpora.generate_text(-n, n % 5)}"
        )
    expected = [
        (doc_id, distance, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(words, items))
        if (distance := min(substring_edit_distances(item, words(text))))
        <= len(item) * error_rate
    ]
    assert 10 < len({row[0] for row in expected}) < 110
    docs = corpora.create_docs_df(spark, enumerate(texts))
    items_df = benchmark(spark, enumerate(items))
    result = find_benchmark_items(docs, items_df, MatchConfig(error_rate))
    full_matches = result.select("doc_id", F.inline("matches")).filter("NOT in_part")
    assert_rows(full_matches.select("doc_id", "distance", "item_id"), expected)


def test_partial_match_detects_thirteen_words_but_not_eleven(spark):
    item = [f"w{i}" for i in range(41)]
    rows = [
        (size, " ".join(["before", *item[start : start + size], "after"]))
        for size in (11, 13)
        for start in range(len(item) - size + 1)
    ]
    docs = corpora.create_docs_df(spark, rows)
    items_df = benchmark(spark, [(0, " ".join(item))])
    result = find_benchmark_items(docs, items_df).select("doc_id", "matches.in_part")
    assert_rows(result, [(size, [True] * (size == 13)) for size, _ in rows])
    assert drop_contaminated(
        docs, items_df, MatchConfig(passage_words=None)
    ).count() == len(rows)


def test_spans_ignore_case_and_punctuation(spark):
    items = [
        (1, "Où est la gare du nord?"),
        (None, "日本語の文章"),
        (3, "la gare"),
        (4, None),
    ] * 2
    rows = [
        (1, "Bon… «OÙ est\nla  gare—du Nord» ici"),
        (2, "où est la du nord"),
        (3, "日本語の文章です"),
    ]
    docs = corpora.add_colliding_columns(corpora.create_docs_df(spark, rows), "matches")
    result = find_benchmark_items(docs, benchmark(spark, items))
    expected = [(1, 0, 1, 1, 7), (2, 1, 1, 0, 5), (3, 0, None, 0, 6)]
    assert_rows(result.select("doc_id", F.inline("matches")).drop("in_part"), expected)


def test_drops_only_contaminated_rows(spark):
    item = corpora.generate_text(77, 30)
    clean_rows = corpora.make_edge_case_rows()
    docs = corpora.create_docs_df(
        spark, [*clean_rows, (1, f"{corpora.generate_text(5, 150_000)} {item}")]
    )
    assert_rows(drop_contaminated(docs, benchmark(spark, [(1, item)])), clean_rows)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(clean_rows) + 1
    assert (
        drop_contaminated(docs.limit(0), benchmark(spark, [(1, item)])).collect() == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_folder):
    items = [
        " ".join(words(row["text"]))
        for row in corpora.read_parquet_rows(sample_folder, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(words(row["text"]))
        for row in corpora.read_parquet_rows(sample_folder)
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        benchmark_leaks(spark, sample_folder).select("doc_id", "contaminated"), expected
    )


def test_query_returns_all_matches_per_document(spark, tmp_path):
    items = [[f"{letter}{i}" for i in range(30)] for letter in "abc"]
    edited = [*items[0][:10], "changed", *items[0][11:]]
    rows = [
        (1, " ".join([*edited, *items[1], *items[2][:14]])),
        (2, "nothing quoted"),
        (3, None),
    ]
    items_df = benchmark(spark, enumerate(map(" ".join, items)))
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    corpora.create_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    matches = [(False, 0, 1, 30, 60), (False, 1, 0, 0, 30), (True, 0, 2, 60, 74)]
    clean_rows = [(doc_id, False, 0, None, None, None, None, []) for doc_id in (2, 3)]
    actual = benchmark_leaks(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert actual == [(1, True, 3, 1, 0, 30, 60, matches), *clean_rows]
