"""The label model recovers the vote distribution, and the classifier detects injected toxic words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.llm.label_model import UNLABELLED, fit_label_model
from cohortloom.llm.queries import toxicity_scores
from cohortloom.llm.toxicity import ToxicityModel, train_toxicity_model
from cohortloom.llm.voters import VoterEnsemble, default_voters, word_list_voter
from tests.compare import assert_rows
from tests.llm import corpora

# All toxic text in these tests is synthetic. No built-in voter matches the words in the first list.
SYNTHETIC_TOXIC_WORDS = ["grokta", "zzarg", "qwomp", "xulfa"]
ENGLISH_TOXIC_WORDS = ["idiot", "moron", "scum", "vermin", "crap"]
LARGE_SYNTHETIC_TOXIC_VOCAB = [f"q{i:03x}" for i in range(3200)]


def make_docs_with_toxic_words(count, toxic_words, seed=0):
    """Generate documents, injecting three toxic words into every fifth one."""
    rng = random.Random(seed)
    for doc_id in range(count):
        words = corpora.words(rng, 60) + rng.sample(toxic_words, 0 if doc_id % 5 else 3)
        yield doc_id, " ".join(rng.sample(words, len(words)))


def make_non_toxic_texts(count):
    rng = random.Random(0)
    return [" ".join(f"w{i}" for i in rng.sample(range(200), 20)) for _ in range(count)]


def assert_detects_toxic_docs(spark, model, toxic_words):
    scored = model.score(
        corpora.create_docs_df(
            spark, make_docs_with_toxic_words(100, toxic_words, seed=1)
        )
    )
    assert_rows(
        scored.select("doc_id", "predicted"), [(n, int(n % 5 == 0)) for n in range(100)]
    )


def test_label_model_recovers_precisions_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.3
    vote_probs = np.where(
        true_labels[:, None], [0.9, 0.7, 0.8, 0.6, 0.1], [0.02, 0.05, 0.1, 0.2, 0.5]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(votes)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    labels = np.full(len(counts), UNLABELLED)
    polarities = np.array([1, 1, 1, 1, -1, 1])
    model = fit_label_model(patterns, counts, labels, polarities)

    assert model.precisions() == pytest.approx(
        true_labels @ (1.0 * votes) / votes.sum(0), abs=0.03
    )
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert model.correlations()[3, 5] > 0.9 > 0.1 > abs(model.correlations()[0, 1])
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1]], bool)) < 0.1


def test_each_default_voter_matches_only_its_category():
    texts = [
        "Idiot.",
        "(vile)",
        "crap",
        "Thanks",
        "shut up",
        "go to hell",
        "s**t",
        "GET OUT!",
    ]
    ensemble = VoterEnsemble(default_voters())
    votes = ensemble.unpack(
        ensemble.vote(pa.array([*texts, "idiomatic scrap", ""])).to_numpy()
    )
    assert (votes == np.eye(10, 8)).all()


def test_learns_new_words_from_labels_without_overfitting_to_duplicates(
    spark, tmp_path
):
    duplicates = [
        (n, "grokta zzarg qwomp harmless rarity") for n in range(1000, 1300, 5)
    ]
    docs = corpora.create_docs_df(
        spark,
        [
            *make_docs_with_toxic_words(600, SYNTHETIC_TOXIC_WORDS),
            *duplicates,
            *corpora.make_edge_case_rows(),
        ],
    )
    label_rows = [(n, int(n % 5 == 0)) for n in [*range(300), *dict(duplicates)]]
    labels = spark.createDataFrame(
        [*label_rows, (5, 0), (6, None), (None, 1)], "doc_id long, toxic int"
    )
    docs = corpora.add_colliding_columns(docs, "score", "toxic", "draw")
    train_toxicity_model(docs, labels, sample_size=400).save(
        spark, f"{tmp_path}/model.json"
    )
    model = ToxicityModel.load(spark, f"{tmp_path}/model.json")
    assert_detects_toxic_docs(spark, model, SYNTHETIC_TOXIC_WORDS)
    assert {v["name"]: v["accuracy"] for v in model.voters}["mined words 1"] > 0.95

    clean_rows = [*corpora.make_edge_case_rows(), (1, "a harmless rarity")]
    toxic_suffix_row = 2, f"{corpora.generate_text(9, 100_000)} Grokta, zzarg! Xulfa."
    assert_rows(
        model.drop_toxic(
            corpora.create_docs_df(spark, [*clean_rows, toxic_suffix_row])
        ),
        clean_rows,
    )
    rows = model.score(docs).collect()
    assert corpora.colliding_columns_preserved(rows) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_learns_every_word_in_large_labelled_vocabulary(spark):
    toxic_texts = [
        f"{word} w{n % 199}" for n, word in enumerate(LARGE_SYNTHETIC_TOXIC_VOCAB * 5)
    ]
    docs = corpora.create_docs_df(
        spark, enumerate([*toxic_texts, *make_non_toxic_texts(12_000)])
    )
    model = train_toxicity_model(
        docs, docs.selectExpr("doc_id", f"doc_id < {len(toxic_texts)} AS toxic")
    )
    clean_texts = make_non_toxic_texts(50)
    filtered_df = model.drop_toxic(
        corpora.create_docs_df(
            spark, enumerate([*clean_texts, *LARGE_SYNTHETIC_TOXIC_VOCAB])
        )
    )
    assert filtered_df.count() == len(clean_texts)
    assert_rows(filtered_df, list(enumerate(clean_texts)))


def test_all_words_cooccurring_with_known_toxic_words_become_features(spark):
    toxic_texts = [
        f"idiot scum crap {word} w{n % 199}"
        for n, word in enumerate(LARGE_SYNTHETIC_TOXIC_VOCAB * 6)
    ]
    docs = corpora.create_docs_df(
        spark, enumerate([*toxic_texts, *make_non_toxic_texts(20_000)])
    )
    model = train_toxicity_model(docs, sample_size=docs.count())
    synthetic_terms = word_list_voter(
        "invented", " ".join(LARGE_SYNTHETIC_TOXIC_VOCAB)
    ).terms
    assert np.isin(synthetic_terms, model.terms).sum() == len(
        LARGE_SYNTHETIC_TOXIC_VOCAB
    )


def test_built_in_voters_need_no_labels(spark):
    model = train_toxicity_model(
        corpora.create_docs_df(
            spark, make_docs_with_toxic_words(500, ENGLISH_TOXIC_WORDS)
        )
    )
    assert_detects_toxic_docs(spark, model, ENGLISH_TOXIC_WORDS)


def test_predicts_non_toxic_without_training_data(spark):
    model = train_toxicity_model(corpora.create_docs_df(spark, []))
    assert (
        model.score(corpora.create_docs_df(spark, [(1, "idiot")])).first().predicted
        == 0
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in corpora.read_parquet_rows(sample_folder, "labels")
    }
    rows = toxicity_scores(spark, sample_folder).collect()
    assert len(rows) == len(corpora.read_parquet_rows(sample_folder))
    assert all(
        row.held_out == (corpora.assign_fold(row.doc_id, 5) == 0) for row in rows
    )
    outcomes = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)
