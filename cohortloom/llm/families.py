"""Clustering of near-duplicate candidates based on their MinHash signatures.

Nodes that share an LSH band fall into the same bucket. Pairs that pass Bayesian pruning form a
graph whose connected components are called *families*. Only connectivity matters, so pairs within
a family can be skipped. In the first pass, a node is compared in only a few of its large buckets,
and only within its own block, which is enough to merge large groups of near-duplicates. In the
second pass, the nodes outside each large bucket's largest family are compared with all others in
the bucket, so no connection is missed. If there are too many such nodes, the bucket's texts are
linked by their rarest shingles instead, which is also lossless.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.documents import join_doc_attributes, sanitize_text
from cohortloom.llm.minhash import VALUE_BYTES, SignaturePruner, SimilarityConfig
from cohortloom.llm.rare_shingles import rare_shingle_edges
from cohortloom.llm.tiles import (
    required_blocks,
    is_oversized,
    open_tiles,
    diagonal_tiles,
    iter_tile_pairs,
    rebatch_by_tile,
)
from cohortloom.operators.graph import connected_components, merge_labels
from cohortloom.operators.joins import join_counted, join_lookup, salted_join
from cohortloom.operators.ordering import get_top_n_rows
from cohortloom.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

INITIAL_BUCKETS = 2


def _connect_candidates(
    batches: Iterator[pa.RecordBatch], pruner: SignaturePruner
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_tile(batches, "signature"):
        nodes, node_idx = np.unique(tiles["node"].to_numpy(), return_inverse=True)
        labels = np.arange(len(nodes))
        signatures = pruner.unpack(tiles["signature"])
        for left, right in iter_tile_pairs(tiles):
            disconnected = labels[node_idx[left]] != labels[node_idx[right]]
            left, right = pruner.survivors(
                signatures, left[disconnected], right[disconnected]
            )
            labels = merge_labels(labels, node_idx[left], node_idx[right])
        yield pa.record_batch([nodes, nodes[labels]], ["node", "leader"])


def _build_edges(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build edges connecting the pairs that pass pruning, skipping pairs already connected."""
    connect = partial(_connect_candidates, pruner=SignaturePruner(similarity))
    return (
        tiles.mapInArrow(connect, "node long, leader long")
        .filter("node != leader")
        .distinct()
    )


def _bucket_entries(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode each ``node`` into one row per LSH band, with the bucket hash as ``group``."""
    width = similarity.band_size * VALUE_BYTES
    bands = ", ".join(
        f"xxhash64({band}, substring(signature, {band * width + 1}, {width}))"
        for band in range(similarity.nb_bands)
    )
    return nodes.selectExpr("node", f"explode(array({bands})) AS group")


def _mark_largest_settled(entries: DataFrame, families: DataFrame) -> DataFrame:
    """Return entries of multi-family buckets, flagging each one's largest family as ``settled``."""
    labelled = entries.join(families, "node", "left")
    entries = materialize(
        labelled.selectExpr("group", "node", "coalesce(component, node) family")
    )
    buckets = (
        entries.groupBy("group", "family")
        .count()
        .groupBy("group")
        .agg(
            F.max(F.struct("count", "family")).alias("top"),
            F.sum("count").alias("total"),
        )
        .filter("total > top.count")
        .select(
            "group",
            F.col("top.family").alias("largest"),
            required_blocks(F.col("top.count")).alias("nb_settled"),
            required_blocks(F.expr("total - top.count")).alias("nb_loose"),
        )
    )
    joined = join_lookup(entries, buckets, ["group"], "node")
    return joined.withColumn("settled", F.expr("family = largest")).drop(
        "family", "largest"
    )


def with_texts(docs: DataFrame, members: DataFrame, nb_members: int) -> DataFrame:
    """Add the ``text`` for each ``node`` by joining to ``docs`` on ``row``."""
    joined, struct_col = join_doc_attributes(docs, members, nb_members, "inner")
    return joined.select(f"{struct_col}.*", sanitize_text()).dropDuplicates(["node"])


def find_families(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a ``group`` to each materialized ``node`` of ``docs`` that may be a near-duplicate."""
    entries = _bucket_entries(nodes, similarity)
    signatures = nodes.select("node", "signature")
    shared_buckets, metrics = materialize_with_metrics(
        entries.groupBy("group")
        .count()
        .filter("count > 1")
        .select("group", required_blocks(F.col("count")).alias("nb_blocks")),
        nb_large=F.expr("count_if(nb_blocks > 1)"),
    )

    def cluster_within_blocks(members: DataFrame) -> DataFrame:
        return connected_components(
            _build_edges(diagonal_tiles(members.join(signatures, "node")), similarity)
        )

    small_bucket_entries = salted_join(
        entries, shared_buckets.filter("nb_blocks = 1"), ["group"], "node"
    )
    if not metrics["nb_large"]:
        return cluster_within_blocks(small_bucket_entries).toDF("node", "group")
    large_buckets = shared_buckets.filter("nb_blocks > 1")
    large_bucket_entries = materialize(
        join_counted(entries, large_buckets, metrics["nb_large"], ["group"], "node")
    )
    sampled = get_top_n_rows(
        large_bucket_entries, [F.xxhash64("node", "group")], INITIAL_BUCKETS, ["node"]
    )
    families = materialize(
        cluster_within_blocks(small_bucket_entries.unionByName(sampled.drop("rank_no")))
    )
    remaining = _mark_largest_settled(large_bucket_entries, families)
    oversized = remaining.filter(is_oversized())
    tiled = remaining.filter(~is_oversized())
    edges = _build_edges(open_tiles(tiled.join(signatures, "node")), similarity).union(
        families
    )
    if not oversized.isEmpty():
        members = nodes.select("row", "node").join(oversized, "node", "left_semi")
        texts = with_texts(docs, *materialize_with_count(members))
        edges = edges.union(rare_shingle_edges(texts, similarity))
    return connected_components(edges).toDF("node", "group")
