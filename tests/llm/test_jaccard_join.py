"""The Jaccard join finds exactly the same pairs as a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.llm import families, jaccard_join, tiles
from cohortloom.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from cohortloom.llm.minhash import SignaturePruner, SimilarityConfig
from cohortloom.llm.queries import near_duplicate_classes
from cohortloom.llm.rare_shingles import rare_shingle_edges
from tests.compare import assert_rows
from tests.llm import corpora


def shingles(text):
    words = (text or "").lower().encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def find_similar_pairs(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        overlap = len(first & second)
        if (jaccard := overlap / (len(first) + len(second) - overlap)) >= 0.8:
            yield a, b, jaccard


def brute_force_near_dedup(rows):
    rows = sorted(rows, key=lambda row: corpora.id_sort_key(row[0]))
    labels, degrees = list(range(len(rows))), defaultdict(int)
    for a, b, _ in find_similar_pairs(rows):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    for i, label in enumerate(labels):
        yield rows[i][0], rows[label][0], labels.count(label), degrees[i], i == label


def make_near_duplicate_docs():
    """Generate near and exact duplicates, a chain of edits, and a pair exactly at the threshold."""
    rng = random.Random(2)
    base = corpora.generate_text(10, 90)
    chain = [corpora.generate_text(11, 80)]
    for _ in range(12):
        chain.append(corpora.apply_random_edits(rng, chain[-1], 1))
    words = [f"w{n}" for n in range(55)]
    texts = [
        corpora.apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(60)
    ]
    texts += [base.upper().replace(" ", "\n")] * 15 + chain
    texts += [" ".join(words[:count]) for count in (44, 54, 55)]
    texts += [f"{base} {corpora.generate_text(n, 40)}" for n in range(20, 40)] + [
        "a b",
        "A  b",
        "a",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_similarity_classes_with_many_tiles(spark, monkeypatch, tiny_limits):
    monkeypatch.setattr(tiles, "BLOCK_NODES", 9)
    monkeypatch.setattr(tiles, "PAIRS_AT_ONCE", 50)
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    rows = make_near_duplicate_docs() + corpora.make_edge_case_rows()
    docs = corpora.add_colliding_columns(
        corpora.create_docs_df(spark, rows), "kept", "size", "signature"
    )
    assert_rows(similarity_classes(docs), brute_force_near_dedup(rows))


@pytest.fixture
def nb_sent(monkeypatch):
    """Set the block size to 10 and record the max rows emitted per group by each open_tiles call."""
    counts = []

    def open_tiles_spy(members):
        tiles_df = tiles.open_tiles(members)
        counts.append(
            tiles_df.groupBy("group").count().agg({"count": "max"}).first()[0] or 0
        )
        return tiles_df

    monkeypatch.setattr(tiles, "BLOCK_NODES", 10)
    monkeypatch.setattr(families, "open_tiles", open_tiles_spy)
    monkeypatch.setattr(jaccard_join, "open_tiles", open_tiles_spy)
    return counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, nb_sent):
    rng = random.Random(3)
    base = corpora.generate_text(12, 300)
    cluster = [
        corpora.apply_random_edits(rng, base, rng.randint(1, 2)) for _ in range(300)
    ]
    outliers = [
        corpora.apply_random_edits(rng, base, nb_edits) for nb_edits in range(4, 12)
    ]
    rows = list(enumerate(cluster + cluster[:20] + outliers))
    assert_rows(
        similarity_classes(corpora.create_docs_df(spark, rows)),
        brute_force_near_dedup(rows),
    )
    assert len(nb_sent) == 2 and max(nb_sent) < 2 * len(cluster)


def make_templated_docs(nb_suffix_words):
    """Generate unrelated texts with shared boilerplate, plus near duplicates of some and of the boilerplate."""
    rng = random.Random(5)
    boilerplate = corpora.generate_text(14, 120)
    texts = [
        f"{boilerplate} {corpora.generate_text(100 + n, nb_suffix_words)}"
        for n in range(400)
    ]
    texts += [
        corpora.apply_random_edits(rng, text, rng.randint(0, 6)) for text in texts[:60]
    ]
    texts += [
        corpora.apply_random_edits(rng, boilerplate, rng.randint(0, 2))
        for _ in range(25)
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "nb_own_words", [40, 90], ids=["one family", "crowded buckets"]
)
def test_shared_boilerplate_avoids_all_pairs_comparison(
    spark, monkeypatch, nb_sent, nb_own_words
):
    monkeypatch.setattr(tiles, "MOST_LOOSE_BLOCKS", 2)
    rows = make_templated_docs(nb_own_words)
    assert_rows(
        similarity_classes(corpora.create_docs_df(spark, rows)),
        brute_force_near_dedup(rows),
    )
    assert max(nb_sent) < 2 * len(rows)


def test_rare_shingle_edges_include_threshold_pair_and_exclude_unrelated_docs(spark):
    words = [f"w{n}" for n in range(54)]
    boilerplate = corpora.generate_text(15, 60)
    texts = [" ".join(words[:44]), " ".join(words), None]
    texts += [f"{boilerplate} own{n} {corpora.generate_text(n, 20)}" for n in range(30)]
    nodes = corpora.create_docs_df(spark, enumerate(texts), id_name="node")
    assert_rows(rare_shingle_edges(nodes, SimilarityConfig()), [(1, 0)])


def test_central_texts_are_pairwise_similar():
    rng = random.Random(4)
    base = corpora.generate_text(13, 200)
    config = SimilarityConfig()
    texts = pa.array(
        [corpora.apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(200)]
    )
    is_central = config.is_central(
        texts, pa.repeat(config.centre(texts[:9]), len(texts))
    )
    core = list(enumerate(texts.filter(is_central).to_pylist()))
    assert 50 < len(core) < 150
    assert len(list(find_similar_pairs(core))) == len(core) * (len(core) - 1) // 2


def test_unrelated_texts_have_an_empty_centre_and_no_core():
    texts = pa.array(["", *(corpora.generate_text(seed, 30) for seed in range(3))])
    assert SimilarityConfig().centre(texts) == b""
    assert not any(SimilarityConfig().is_central(texts, pa.repeat(b"", 4)).to_pylist())


@pytest.mark.parametrize("crowded", [False, True])
def test_similar_pairs_contain_only_representatives(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(tiles, "BLOCK_NODES", 2)
        monkeypatch.setattr(tiles, "MOST_LOOSE_BLOCKS", 0)
    rows = make_near_duplicate_docs()
    representatives = {}
    expected_membership = [
        (doc_id, representatives.setdefault(shingles(text), doc_id))
        for doc_id, text in rows
    ]
    expected_pairs = [
        pair
        for pair in find_similar_pairs(rows)
        if set(pair[:2]) <= set(representatives.values())
    ]
    assert 0.8 in [jaccard for *_, jaccard in expected_pairs]
    pairs, membership = similar_pairs(corpora.create_docs_df(spark, rows))
    assert_rows(pairs, expected_pairs)
    assert_rows(membership, expected_membership)


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    rows = corpora.make_edge_case_rows()
    docs = corpora.add_colliding_columns(corpora.create_docs_df(spark, rows), "first")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and corpora.colliding_columns_preserved(
        deduped_df.collect()
    )
    assert_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in brute_force_near_dedup(rows) if row[-1]],
    )


def test_pruning_threshold_matches_posterior():
    config = SimilarityConfig(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def posterior(nb_matches, nb_compared):
        density = grid**nb_matches * (1 - grid) ** (nb_compared - nb_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for nb_compared in (32, 96, 160):
        min_matches = config.least_matches(nb_compared)
        assert (
            posterior(min_matches - 1, nb_compared)
            < 1e-3
            <= posterior(min_matches, nb_compared)
        )


def test_signatures_estimate_jaccard_and_prune_dissimilar_pairs():
    def make_window(start):
        return " ".join(f"w{n}" for n in range(start, start + 904))

    # Jaccard similarity is 0.8 for windows offset by 100 words and 5/13 for those offset by 400.
    starts = [1000 * n + shift for n in range(150) for shift in (0, 100, 400)]
    pruner = SignaturePruner(SimilarityConfig())
    chunks = pruner.unpack(
        SimilarityConfig().sketch(pa.array(map(make_window, starts))).field("signature")
    )
    signatures = np.hstack(chunks)
    left = np.arange(0, len(starts), 3)
    match_rates = (signatures[left] == signatures[left + 1]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx((0.8 * 0.2 / 160) ** 0.5, rel=0.2)
    assert len(pruner.survivors(chunks, left, left + 1)[0]) == len(left)
    assert len(pruner.survivors(chunks, left, left + 2)[0]) == 0


def test_rejects_lsh_bands_with_insufficient_recall():
    with pytest.raises(ValueError, match="miss links"):
        SimilarityConfig(threshold=0.5)


def test_query(spark, small_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in corpora.read_parquet_rows(small_folder)
    ]
    assert_rows(
        near_duplicate_classes(spark, small_folder), brute_force_near_dedup(rows)
    )
