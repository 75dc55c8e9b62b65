"""Text scoring with byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision, conditioned on the earlier
bits, has a context tree over the preceding bytes. Every node holds a Krichevsky-Trofimov (KT)
estimate, and its weighted probability is the mean of that estimate and the product of its
children's weighted probabilities. This mixes all depths by how well they compress the training
texts. Scoring uses the fitted trees and does not update them.

The trees stay distributed. Spark partitions the byte n-gram counts by their last two context
bytes, or more for skewed contexts, which gives complete subtrees of bounded size. Only the nodes
above the subtrees are broadcast: the top two levels (257 contexts) and the skewed contexts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    CHUNK_BYTES,
    as_bytes,
    rebatch_by_group,
    split_into_windows,
)
from cohortloom.llm.tallies import count_keys, sum_values
from cohortloom.llm.words import split_on_whitespace
from cohortloom.runtime import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

DEPTH = 6
SUBTREE_DEPTH = 2
SUBTREE_GRAMS = 1 << 16
GRAM_BYTES_AT_ONCE = 1 << 23

# This byte never occurs in UTF-8, so it serves as context padding and as the end-of-text marker.
_BOUNDARY = b"\xff"


def _extract_byte_ngrams(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and n-grams, packed as integers with the target in the lowest byte."""
    padded = [
        _BOUNDARY * depth + text + _BOUNDARY for text in as_bytes(pc.ascii_lower(texts))
    ]
    width = 4 if depth < 4 else 8
    for chunks in split_into_windows(padded, depth, CHUNK_BYTES):
        counts = [max(len(chunk) - depth, 0) for chunk in chunks]
        views = [
            np.ndarray(count, f">u{width}", chunk + bytes(width), strides=(1,))
            for chunk, count in zip(chunks, counts)
        ]
        ngrams = np.concatenate(views, dtype=f"u{width}") >> 8 * (width - depth - 1)
        yield np.repeat(np.arange(len(chunks)), counts), ngrams


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]


class _Nodes(NamedTuple):
    """Bit counts and summed child log probabilities for the nodes at one depth."""

    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None

    def weigh(self) -> _WeightedNodes:
        """Mix each node's KT estimate with its children's. Leaves use the KT estimate alone."""
        totals = self.zeros + self.ones
        log_kt = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        log_kt -= _log_gamma(totals + 1) + math.log(math.pi)
        prob_one = (self.ones + 0.5) / (totals + 1)
        if self.log_children is None:
            return _WeightedNodes(log_kt, np.ones(len(totals)), prob_one)
        log_sum = np.logaddexp(log_kt, self.log_children)
        kt_weight = np.exp(-np.logaddexp(0, self.log_children - log_kt))
        return _WeightedNodes(log_sum - math.log(2), kt_weight, prob_one)

    def parents(self, weighted: _WeightedNodes, parent_idx: np.ndarray) -> _Nodes:
        """Aggregate nodes by ``parent_idx`` to build the level above."""
        stats = self.zeros, self.ones, weighted.log_probability
        return _Nodes(*(np.bincount(parent_idx, stat) for stat in stats))


class _WeightedNodes(NamedTuple):
    log_probability: np.ndarray
    own_share: np.ndarray
    chance_of_one: np.ndarray

    def blend(self, node: np.ndarray, child_prob: np.ndarray | float) -> np.ndarray:
        """Return P(bit = 1) at ``node``, mixed with the prediction of its child on the path."""
        return child_prob + self.own_share[node] * (
            self.chance_of_one[node] - child_prob
        )


def _ancestors(node_ids: np.ndarray, level: int) -> np.ndarray:
    return node_ids & (256 ** (level + 1) - 1)


def _weight_subtrees(
    table: pa.Table, depth: int, top_level: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, _Nodes]]:
    """Weight complete subtrees bottom-up for each of the eight bit positions.

    Yields each n-gram's bit, its node index at ``top_level`` and the subtree's P(bit = 1),
    followed by the ids of those nodes and the subtrees' contributions to their statistics. A node
    id packs the context and, in the lowest byte, a leading 1 bit followed by the known bits.
    """
    ngrams = table["key"].to_numpy()
    counts = table["marked"].to_numpy()
    for bit_pos in range(8):
        bit = (ngrams >> (7 - bit_pos)) & 1
        leaves = (ngrams & ~0xFF) | (((ngrams & 0xFF) | 0x100) >> (8 - bit_pos))
        node_ids, node_idx = np.unique(leaves, return_inverse=True)
        nodes = _Nodes(
            np.bincount(node_idx, counts * (1 - bit)),
            np.bincount(node_idx, counts * bit),
            None,
        )
        prob_one = 0.5
        for level in range(depth - 1, top_level - 1, -1):
            weighted = nodes.weigh()
            prob_one = weighted.blend(node_idx, prob_one)
            node_ids, parent_idx = np.unique(
                _ancestors(node_ids, level), return_inverse=True
            )
            nodes = nodes.parents(weighted, parent_idx)
            node_idx = parent_idx[node_idx]
        yield bit, node_idx, prob_one, node_ids, nodes


def _context(length: int) -> Column:
    """Return an n-gram's last ``length`` context bytes, with a leading 1 to encode the length."""
    return F.shiftright("key", 8).bitwiseAND(256**length - 1) + 256**length


def with_subtrees(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``subtree``: the shortest context shared by at most ``SUBTREE_GRAMS`` n-grams."""
    lengths = [
        n for n in range(SUBTREE_DEPTH, depth) if 256 ** (depth - n + 1) > SUBTREE_GRAMS
    ]
    contexts = [_context(length) for length in lengths]
    sizes = (
        ngrams.select(F.explode(F.array(*contexts).cast("array<long>")))
        .groupBy("col")
        .count()
    )
    skewed = [
        context for context, _ in sizes.filter(F.col("count") > SUBTREE_GRAMS).collect()
    ]
    candidates = [F.when(~context.isin(skewed), context) for context in contexts]
    return ngrams.withColumn(
        "subtree", F.coalesce(*candidates, _context(SUBTREE_DEPTH + len(lengths)))
    )


def _iter_subtrees(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(top_level, table)`` for complete subtrees whose parents are at the same level."""
    for table in rebatch_by_group(batches, ["subtree"], GRAM_BYTES_AT_ONCE):
        bounds = np.searchsorted(
            table["subtree"].to_numpy(), 256 ** np.arange(1, depth + 2)
        )
        for top_level, (start, stop) in enumerate(pairwise(bounds)):
            if start < stop:
                yield top_level, table[start:stop]


def _sum_top_nodes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for top_level, table in _iter_subtrees(batches, depth):
        for *_, node_ids, nodes in _weight_subtrees(table, depth, top_level):
            columns = [np.full(len(node_ids), top_level), node_ids, *nodes]
            yield pa.record_batch(columns, ["level", "node", *_Nodes._fields])


def _weight_top_levels(
    subtrees: DataFrame, depth: int
) -> dict[int, tuple[np.ndarray, _WeightedNodes]]:
    """Return the sorted node ids and weighted nodes for each level above the subtrees."""
    schema = "level long, node long, zeros double, ones double, log_children double"
    totals = (
        subtrees.mapInArrow(partial(_sum_top_nodes, depth=depth), schema)
        .groupBy("level", "node")
        .agg(*(F.sum(name).alias(name) for name in _Nodes._fields))
        .toArrow()
    )
    levels, children = {}, []
    for level in range(depth - 1, -1, -1):
        level_totals = totals.filter(pc.field("level") == level)
        subtree_stats = [
            level_totals[name].to_numpy() for name in ("node", *_Nodes._fields)
        ]
        node_ids, *stats = map(np.concatenate, zip(subtree_stats, *children))
        node_ids, node_idx = np.unique(_ancestors(node_ids, level), return_inverse=True)
        nodes = _Nodes(*(np.bincount(node_idx, stat) for stat in stats))
        weighted = nodes.weigh()
        levels[level] = node_ids, weighted
        children = [(node_ids, nodes.zeros, nodes.ones, weighted.log_probability)]
    return levels


def code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute ``bits``, the code length of each counted n-gram's last byte given its context."""
    subtrees = (
        with_subtrees(ngrams, depth)
        .repartition("subtree")
        .sortWithinPartitions("subtree")
    )
    levels = _weight_top_levels(subtrees, depth)

    def compute_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for top_level, table in _iter_subtrees(batches, depth):
            keys = table["key"].to_numpy()
            total = table["total"].to_numpy()
            bits = np.zeros(len(keys))
            for bit, node_idx, prob_one, node_ids, _ in _weight_subtrees(
                table, depth, top_level
            ):
                for level in range(top_level, -1, -1):
                    level_node_ids, weighted = levels[level]
                    ancestor_idx = np.searchsorted(
                        level_node_ids, _ancestors(node_ids, level)
                    )
                    prob_one = weighted.blend(ancestor_idx[node_idx], prob_one)
                bits -= np.log2(np.where(bit, prob_one, 1 - prob_one))
            yield pa.record_batch([keys, total, bits], ["key", "total", "bits"])

    return subtrees.mapInArrow(compute_bits, "key long, total long, bits double")


def _tree_scores(docs: DataFrame, learn_from: Column, depth: int) -> DataFrame:
    extract_ngrams = partial(_extract_byte_ngrams, depth=depth)
    lengths = materialize(
        code_lengths(materialize(count_keys(docs, extract_ngrams, learn_from)), depth)
    )
    return sum_values(docs, extract_ngrams, lengths, bits=F.col("bits")).select(
        "row",
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / F.col("nb_keys")).alias("bits_per_byte"),
    )


def _word_keys(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = split_on_whitespace(pc.ascii_lower(texts))
    yield words.owners(), words.hashes


def _word_scores(docs: DataFrame, learn_from: Column) -> DataFrame:
    word_counts, metrics = materialize_with_metrics(
        count_keys(docs, _word_keys, learn_from),
        nb_words=F.zeroifnull(F.sum("marked")),
        nb_distinct=F.count_if(F.col("marked") > 0),
    )
    nb_eos = docs.filter(learn_from).count()
    eos_in_vocab = min(nb_eos, 1)
    nb_tokens = metrics["nb_words"] + nb_eos
    smoothed_total = nb_tokens + 0.5 * (metrics["nb_distinct"] + eos_in_vocab + 1)
    count = F.col("marked")
    sums = sum_values(
        docs,
        _word_keys,
        word_counts,
        known=count > 0,
        base=F.log10((count + 0.5) / smoothed_total),
    )
    return sums.select(
        "row",
        (F.col("nb_keys") + 1).alias("n_tokens"),
        (F.col("known").cast("long") + eos_in_vocab).alias("n_known"),
        F.lit(nb_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + math.log10((nb_eos + 0.5) / smoothed_total)).alias(
            "base_score"
        ),
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each step. Later steps read materialized results."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, True)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def score_texts(docs: DataFrame, learn_from: Column, depth: int = DEPTH) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, then score the full text of every row.

    ASCII letters are lowercased. Each output row has ``doc_id`` and:

    - ``score``: log10 probability of the bytes and end marker, with ``depth`` bytes of context;
    - ``bits_per_byte``: the equivalent mean code length, counting the end marker as a byte;
    - ``base_score``: baseline log10 probability of the words and end marker under a unigram model
      with add-0.5 smoothing. Of these ``n_tokens``, ``n_known`` occur among the ``train_tokens``.

    A null or empty text consists of just the end marker. Duplicate rows are each trained on and
    scored. Without training data, each byte costs eight bits. Other columns are ignored, and empty
    input gives empty output. At any depth, a subtree has at most ``SUBTREE_GRAMS`` n-grams.
    """
    if not SUBTREE_DEPTH <= depth <= 6:
        raise ValueError(f"depth must be between {SUBTREE_DEPTH} and 6")
    spark = docs.sparkSession
    with _eager_shuffle_cleanup(spark):
        word_scores = materialize_with_cleanup(
            spark, partial(_word_scores, docs, learn_from)
        )
        byte_scores = materialize_with_cleanup(
            spark, partial(_tree_scores, docs, learn_from, depth)
        )
    deduplicated = byte_scores.groupBy("row").agg(
        *(F.min(n).alias(n) for n in ("score", "bits_per_byte"))
    )
    return word_scores.join(deduplicated, "row").select("row.doc_id", "*").drop("row")
