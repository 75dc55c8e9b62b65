"""Lossless prefix filtering for large groups of texts that share boilerplate.

A licence or page template makes unrelated texts match in most of their MinHash values. However, if
each text's shingles are sorted by document frequency, two texts with similarity at least ``t`` must
share a shingle in the rarest ``1 - t`` fraction of each (Chaudhuri, Ganti and Kaushik, ICDE 2006).
Boilerplate sorts last, so these prefixes only connect texts that also share other content.
The work is linear in the number of words, and no pairs are enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import apply_text_kernel
from cohortloom.llm.minhash import SimilarityConfig
from cohortloom.operators.joins import join_lookup
from cohortloom.runtime import materialize


def _rarest_shared_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a ``node, shingle`` row for each prefix shingle that also occurs in another text."""
    shingles = apply_text_kernel(similarity.shingle_lists, "array<long>").alias(
        "shingles"
    )
    node_shingles = materialize(texts.select("node", shingles)).select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_counts = node_shingles.groupBy("shingle").count().filter("count > 1")
    ranked = (
        join_lookup(node_shingles, shared_counts, ["shingle"], "node")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
    )
    min_overlap = F.floor(F.col("size") * similarity.threshold)
    prefix_length = F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")
    prefix = F.slice("shared.shingle", 1, prefix_length)
    return ranked.select("node", F.explode(prefix).alias("shingle"))


def rare_shingle_edges(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node, leader`` edges that put every similar pair in the same connected component."""
    prefix_shingles = materialize(_rarest_shared_shingles(texts, similarity))
    leaders = prefix_shingles.groupBy("shingle").agg(F.min("node").alias("leader"))
    edges = join_lookup(prefix_shingles, leaders, ["shingle"], "node").select(
        "node", "leader"
    )
    return edges.filter("node != leader").distinct()
