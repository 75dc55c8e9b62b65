"""Test context tree weighting scores against a bit-by-bit reference implementation."""

import math
import os
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortloom.llm import context_tree, tallies
from cohortloom.llm.context_tree import score_texts
from cohortloom.llm.queries import text_likelihoods
from tests.compare import assert_rows
from tests.llm import corpora


def iter_bit_contexts(text, depth):
    """Yield (preceding bits in the byte, preceding bytes, bit) for each bit of the text."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from ((bits[:n], data[pos - depth : pos], int(bits[n])) for n in range(8))


class ReferenceContextTreeModel:
    """Score each bit as the ratio of the root's weighted probability with and without that bit."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_own = defaultdict(float)
        self.children = defaultdict(set)
        self.log_weighted = cache(self._log_weighted)
        for text in texts:
            for prefix, context, bit in iter_bit_contexts(text, depth):
                for offset in range(depth + 1):
                    node = prefix, context[offset:]
                    self.log_own[node] += self._log_estimate(node, bit)
                    self.counts[node][bit] += 1
                    if offset:
                        self.children[node].add(context[offset - 1 :])

    def _log_estimate(self, node, bit):
        return math.log((self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1))

    def _log_weighted(self, prefix, suffix, context=None, bit=None):
        node = prefix, suffix
        log_node = self.log_own[node] + (
            self._log_estimate(node, bit) if context else 0
        )
        if len(suffix) == self.depth:
            return log_node
        path_child = context and context[-len(suffix) - 1 :]
        log_children = sum(
            self.log_weighted(prefix, c) for c in self.children[node] - {path_child}
        )
        log_children += (
            self.log_weighted(prefix, path_child, context, bit) if context else 0
        )
        return np.logaddexp(log_node, log_children) - math.log(2)

    def log10(self, text):
        return sum(
            self.log_weighted(prefix, b"", context, bit)
            - self.log_weighted(prefix, b"")
            for prefix, context, bit in iter_bit_contexts(text, self.depth)
        ) / math.log(10)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def compute_word_stats(texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    for text in texts:
        freqs = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1))) for c in freqs
        )
        yield len(freqs), sum(c > 0 for c in freqs), total, base_score


def compute_expected_rows(rows, train_texts, depth):
    model = ReferenceContextTreeModel(train_texts, depth)
    for (doc_id, text), stats in zip(
        rows, compute_word_stats([r[1] for r in rows], train_texts)
    ):
        score = model.log10(text)
        yield doc_id, *stats, score, -score / math.log10(2) / (
            len((text or "").encode()) + 1
        )


@pytest.mark.parametrize(
    ("depth", "cramped"), [(2, False), (3, False), (4, True), (6, True)]
)
def test_scores_match_reference_model(spark, monkeypatch, depth, cramped):
    if cramped:
        monkeypatch.setattr(tallies, "FREQUENT_KEYS", 20)
        monkeypatch.setattr(tallies, "KEYS_PER_TASK", 200)
        monkeypatch.setattr(context_tree, "CHUNK_BYTES", 100)
        monkeypatch.setattr(context_tree, "GRAM_BYTES_AT_ONCE", 50_000)
        monkeypatch.setattr(context_tree, "SUBTREE_GRAMS", 3)
    rows = [(n, corpora.generate_text(n % 8, 25).title()) for n in range(12)]
    rows += [
        (doc_id, text and text[:300]) for doc_id, text in corpora.make_edge_case_rows()
    ]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    docs = corpora.add_colliding_columns(
        corpora.create_docs_df(spark, rows), "score", "marked"
    )
    scores = score_texts(docs, F.col("doc_id") % 3 > 0, depth)
    assert_rows(scores, compute_expected_rows(rows, train_texts, depth), tolerance=1e-6)


def test_skewed_context_is_split_without_losing_ngrams(spark):
    ngram_key = 0x616263 + F.col("id") * 256**3
    ngrams = spark.range(2 * context_tree.SUBTREE_GRAMS).select(ngram_key.alias("key"))
    subtree_counts = context_tree.with_subtrees(ngrams, 6).groupBy("subtree").count()
    sizes = [size for _, size in subtree_counts.collect()]
    assert max(sizes) <= context_tree.SUBTREE_GRAMS and sum(sizes) == ngrams.count()


def test_default_depth_uses_six_bytes_of_context(spark):
    rows = [(0, "a12345x"), (0, "b12345y")] * 50 + [(1, "a12345x"), (2, "a12345y")]
    scores = score_texts(corpora.create_docs_df(spark, rows), F.col("doc_id") == 0)
    score_by_id = dict(scores.select("doc_id", "score").collect())
    assert score_by_id[1] > score_by_id[2] + 1


def test_untrained_model_scores_eight_bits_per_byte(spark):
    rows = corpora.make_edge_case_rows()
    scores = score_texts(corpora.create_docs_df(spark, rows), F.lit(False)).drop(
        "score"
    )
    assert_rows(
        scores, [(doc_id, len(tokens(text)), 0, 0, 0.0, 8.0) for doc_id, text in rows]
    )


def test_empty_table(spark):
    assert score_texts(corpora.create_docs_df(spark, []), F.lit(True)).collect() == []


def test_text_likelihoods_query(spark, small_folder):
    texts = {
        row["doc_id"]: row["text"] for row in corpora.read_parquet_rows(small_folder)
    }
    train_texts = [
        text for doc_id, text in texts.items() if corpora.assign_fold(doc_id, 5) != 1
    ]
    by_doc = zip(texts, compute_word_stats(texts.values(), train_texts))
    result = text_likelihoods(spark, small_folder)
    expected = [
        (doc_id, corpora.assign_fold(doc_id, 5) == 1, *stats)
        for doc_id, stats in by_doc
    ]
    assert_rows(result.drop("score", "bits_per_byte"), expected, tolerance=1e-6)
    assert 1 < result.filter("held_out").agg(F.median("bits_per_byte")).first()[0] < 3


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out = text_likelihoods(spark, data_dir).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score
