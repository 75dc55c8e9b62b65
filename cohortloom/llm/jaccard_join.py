"""Self-join documents on the Jaccard similarity of their shingles, with Bayesian pruning.

1. Documents with the same shingle set are deduplicated into one *node* with a MinHash signature.
2. Nodes that share an LSH band form candidate pairs. Pairs are pruned using only their signatures,
   and the connected components of the remaining pairs are called *families*.
3. Each family member's text is fetched once, however many bands it shares. Within a family, pairs
   are pruned again and the rest are verified exactly. Verified pairs are *links*, and their
   connected components are *classes*.

Candidate pairs exist only within the task that processes their tile, which emits one row per node.
In a multi-block family, each text is first compared with the family's centre. Jaccard distance is a
metric, so texts within half the maximum distance, the *core*, are all linked to each other. Their
links are counted without being enumerated, so a large group of near-duplicates takes linear time.
Only texts outside the core are compared with the whole family. If there are too many, as when
shared boilerplate connects the family, it is first split by its texts' rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import apply_text_kernel
from cohortloom.llm.documents import id_sort_key, filter_kept_rows, row_key
from cohortloom.llm.families import find_families, with_texts
from cohortloom.llm.minhash import SignaturePruner, SimilarityConfig, JaccardVerifier
from cohortloom.llm.rare_shingles import rare_shingle_edges
from cohortloom.llm.tiles import (
    mark_all_unsettled,
    required_blocks,
    is_oversized,
    open_tiles,
    iter_tile_pairs,
    rebatch_by_tile,
)
from cohortloom.operators.graph import connected_components, merge_labels
from cohortloom.operators.joins import join_lookup, salted_join
from cohortloom.operators.ordering import get_top_n_rows
from cohortloom.runtime import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

# Number of members sampled to compute a family's centre. Affects performance, never the result.
CENTRE_SAMPLE_SIZE = 9


def _verify_pairs(
    tiles: pa.Table, similarity: SimilarityConfig, pruner: SignaturePruner
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    signatures = pruner.unpack(tiles["signature"])
    verifier = JaccardVerifier(similarity.shingle_sets(tiles["text"].combine_chunks()))
    for candidates in iter_tile_pairs(tiles):
        left, right = pruner.survivors(signatures, *candidates)
        jaccard = verifier.jaccard(left, right)
        is_match = jaccard >= similarity.threshold
        yield left[is_match], right[is_match], jaccard[is_match]


def _count_links(
    batches: Iterator[pa.RecordBatch],
    similarity: SimilarityConfig,
    pruner: SignaturePruner,
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_tile(batches, "text"):
        nodes = tiles["node"].to_numpy()
        copies = tiles["copies"].to_numpy()
        labels = np.arange(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for left, right, _ in _verify_pairs(tiles, similarity, pruner):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            labels = merge_labels(labels, left, right)
        result = pa.record_batch(
            [nodes, nodes[labels], link_counts], ["node", "leader", "links"]
        )
        yield result.filter(link_counts > 0)


def _list_links(
    batches: Iterator[pa.RecordBatch],
    similarity: SimilarityConfig,
    pruner: SignaturePruner,
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_tile(batches, "text"):
        ids = tiles["doc_id"].combine_chunks()
        for left, right, jaccard in _verify_pairs(tiles, similarity, pruner):
            yield pa.record_batch(
                [ids.take(left), ids.take(right), jaccard], ["a", "b", "jaccard"]
            )


class _PreparedCorpus(NamedTuple):
    rows: DataFrame
    nodes: DataFrame
    texts: DataFrame
    has_large_family: bool


def _prepare_corpus(docs: DataFrame, similarity: SimilarityConfig) -> _PreparedCorpus:
    """Compute MinHash sketches, deduplicate rows into nodes and fetch family members' texts."""
    docs = docs.select("doc_id", "text")
    sketch = apply_text_kernel(
        similarity.sketch, "fingerprint binary, signature binary"
    )
    rows = materialize(
        docs.select(
            row_key(), F.octet_length("text").alias("size"), sketch.alias("sketch")
        ).select(
            "row", "size", "sketch.*", F.monotonically_increasing_id().alias("serial")
        )
    )
    sort_key = F.struct(
        id_sort_key("row.doc_id").alias("rank"), "row", "serial", "size", "signature"
    )
    nodes = materialize(
        rows.groupBy("fingerprint")
        .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
        .select("fingerprint", "copies", "first.*")
        .withColumnRenamed("serial", "node")
    )
    members = materialize(nodes.join(find_families(docs, nodes, similarity), "node"))
    num_blocks = required_blocks(F.count("*"), F.sum("size"))
    block_counts = members.groupBy("group").agg(num_blocks.alias("nb_blocks"))
    member_metadata, metrics = materialize_with_metrics(
        join_lookup(
            members.select("row", "node", "group", "copies"),
            block_counts,
            ["group"],
            "node",
        ),
        nb_members=F.count("*"),
        nb_in_large=F.expr("count_if(nb_blocks > 1)"),
    )
    texts = (
        with_texts(docs, member_metadata, metrics["nb_members"])
        .join(members.select("node", "signature"), "node")
        .withColumn("doc_id", F.col("row.doc_id"))
    )
    return _PreparedCorpus(rows, nodes, texts.drop("row"), metrics["nb_in_large"] > 0)


def _mark_core_members(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Flag each ``node`` in its family's core as ``settled`` and attach per-family statistics."""

    def compute_centre(sample: pa.Table) -> pa.Table:
        centre = similarity.centre(sample["text"].combine_chunks())
        return pa.table({"group": sample["group"][:1], "centre": [centre]})

    @F.arrow_udf("boolean")
    def is_central(texts: pa.Array, centres: pa.Array) -> pa.Array:
        return similarity.is_central(texts, centres)

    def count_blocks_where(condition: Column) -> Column:
        return required_blocks(
            F.count_if(condition), F.sum(F.when(condition, F.col("size")))
        )

    members = texts.select("group", "node")
    sampled_nodes = get_top_n_rows(
        members, [F.xxhash64("node")], CENTRE_SAMPLE_SIZE, ["group"]
    )
    samples = join_lookup(texts, sampled_nodes.select("node"), ["node"], "node").select(
        "group", "text"
    )
    centres = samples.groupBy("group").applyInArrow(
        compute_centre, "group long, centre binary"
    )
    flagged = materialize(
        salted_join(texts, materialize(centres), ["group"], "node")
        .withColumns(
            {"settled": is_central("text", "centre"), "size": F.octet_length("text")}
        )
        .select("group", "node", "copies", "size", "settled")
    )
    family_stats = flagged.groupBy("group").agg(
        count_blocks_where(F.col("settled")).alias("nb_settled"),
        count_blocks_where(~F.col("settled")).alias("nb_loose"),
        F.expr("min(node) FILTER (WHERE settled) AS core_leader"),
        F.expr("sum(copies) FILTER (WHERE settled) AS core_copies"),
    )
    return join_lookup(flagged, family_stats, ["group"], "node")


def _split_families(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split families without separating linked texts, and drop texts that cannot have a link."""
    components = connected_components(rare_shingle_edges(texts, similarity)).toDF(
        "node", "group"
    )
    members = materialize(texts.drop("group", "nb_blocks").join(components, "node"))
    num_blocks = required_blocks(F.count("*"), F.sum(F.octet_length("text")))
    block_counts = members.groupBy("group").agg(num_blocks.alias("nb_blocks"))
    return join_lookup(members, block_counts, ["group"], "node")


def _verified_links(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return rows with a ``node``, a ``leader`` from its class and a partial ``links`` count."""
    count_links = partial(
        _count_links, similarity=similarity, pruner=SignaturePruner(similarity)
    )
    return open_tiles(members).mapInArrow(
        count_links, "node long, leader long, links long"
    )


def _links_with_cores(
    texts: DataFrame, similarity: SimilarityConfig, may_split: bool
) -> DataFrame:
    """Extend ``_verified_links`` to large families, splitting oversized ones at most once."""
    small = texts.filter("nb_blocks = 1")
    large = texts.filter("nb_blocks > 1").drop("nb_blocks")
    flagged = _mark_core_members(large, similarity)
    should_split = is_oversized() & F.lit(may_split)
    oversized = flagged.filter(should_split)
    unsplit = flagged.filter(~should_split)
    core_links = unsplit.filter("settled").selectExpr(
        "node", "core_leader", "core_copies - copies"
    )
    to_verify = unsplit.filter("nb_loose > 0").select(
        "node", "settled", "nb_settled", "nb_loose"
    )
    members = mark_all_unsettled(small).unionByName(
        join_lookup(large, to_verify, ["node"], "node")
    )
    links = _verified_links(members, similarity).union(core_links)
    if oversized.isEmpty():
        return links
    subfamilies = _split_families(
        large.join(oversized, "node", "left_semi"), similarity
    )
    return links.union(_links_with_cores(subfamilies, similarity, may_split=False))


def _find_links(corpus: _PreparedCorpus, similarity: SimilarityConfig) -> DataFrame:
    if corpus.has_large_family:
        return _links_with_cores(materialize(corpus.texts), similarity, may_split=True)
    return _verified_links(mark_all_unsettled(corpus.texts), similarity)


def _compute_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    corpus = _prepare_corpus(docs, similarity)
    links = materialize(_find_links(corpus, similarity))
    edges = links.filter("node != leader").select("node", "leader")
    matched_nodes = materialize(
        corpus.nodes.drop("signature")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .filter("copies > 1 OR links > 0")
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    classes = matched_nodes.groupBy("component").agg(
        F.min(F.struct("rank", "row", "node")).alias("first"),
        F.sum("copies").alias("class_size"),
    )
    assignments = join_lookup(matched_nodes, classes, ["component"], "node").selectExpr(
        "fingerprint",
        "first",
        "class_size",
        "copies - 1 + zeroifnull(links) AS n_links",
    )
    rows = corpus.rows.select("fingerprint", "row", "serial")
    return join_lookup(rows, assignments, ["fingerprint"], "serial", "left").selectExpr(
        "row",
        "coalesce(first.row, row).doc_id AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "zeroifnull(n_links) AS n_links",
        "coalesce(first.node, serial) = serial AS kept",
    )


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, class_id, class_size, n_links, kept`` per row.

    ``n_links`` counts the other rows linked to this one, including exact duplicates. A class is a
    connected component of the link graph. Its id is its smallest ``doc_id`` (nulls last), and that
    row is marked ``kept``; if the row is duplicated, only one copy is kept. Null texts and texts
    without words are duplicates of each other. Other columns are ignored, and an empty input gives
    an empty result.
    """
    classes = materialize_with_cleanup(
        docs.sparkSession, partial(_compute_classes, docs, similarity)
    )
    return classes.select("row.doc_id", "*").drop("row")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the unchanged input rows that ``similarity_classes`` marks as ``kept``."""
    classes = materialize_with_cleanup(
        docs.sparkSession, partial(_compute_classes, docs, similarity)
    )
    return filter_kept_rows(docs, classes)


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of representatives and a mapping from each row to its representative.

    Each pair has ``left_id <= right_id`` and a ``jaccard`` similarity. The second DataFrame maps
    each ``doc_id`` to its ``representative_id``, the smallest id with the same shingle set.
    """
    rows, nodes, texts, has_large_family = _prepare_corpus(docs, similarity)
    if has_large_family:
        texts = materialize(texts)
        should_split = is_oversized("nb_blocks")
        texts = texts.filter(~should_split).unionByName(
            _split_families(texts.filter(should_split), similarity)
        )
    tiles = open_tiles(mark_all_unsettled(texts))
    list_links = partial(
        _list_links, similarity=similarity, pruner=SignaturePruner(similarity)
    )
    pairs = tiles.mapInArrow(list_links, "a long, b long, jaccard double").selectExpr(
        "least(a, b) AS left_id", "if(least(a, b) <=> a, b, a) AS right_id", "jaccard"
    )
    representatives = nodes.selectExpr("fingerprint", "row.doc_id AS representative_id")
    rows = rows.select("fingerprint", "row.doc_id", "serial")
    members = join_lookup(rows, representatives, ["fingerprint"], "serial")
    return pairs, members.select("doc_id", "representative_id")
