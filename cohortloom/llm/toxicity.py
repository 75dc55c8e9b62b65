"""A toxicity classifier trained by weak supervision.

Lexicon and regex labelling functions (voters) vote on every document. A generative label model
estimates their accuracies and correlations from vote pattern counts, and converts the votes to
soft labels. A logistic regression on term features is trained on these and produces the scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.batches import apply_text_kernel
from cohortloom.llm.documents import sanitize_text
from cohortloom.llm.label_model import UNLABELLED, LabelModel, fit_label_model, sigmoid
from cohortloom.llm.voters import (
    VoterEnsemble,
    Voter,
    default_voters,
    mine_voters,
    find_discriminative_terms,
    match_known_terms,
)
from cohortloom.llm.words import KeySet
from cohortloom.runtime import materialize, materialize_with_count, scratch_scope
from cohortloom.sources.storage import read_json_document, write_json_document

SAMPLE_SIZE = 30_000
MAX_MINING_LABELS = 200_000
THRESHOLD = 0.5
FEATURE_PRECISION = 0.5
L1_PENALTY = 0.1
L2_PENALTY = 0.02
NB_SWEEPS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier with one weight per entry in the sorted ``terms``, plus voter metrics."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    voters: list[dict[str, Any]]

    def _probability(self) -> Column:
        vocabulary = KeySet(self.terms)

        def score_batch(texts: pa.Array) -> pa.Array:
            doc_idx, term_idx = match_known_terms(vocabulary, texts)
            weight_sums = np.bincount(doc_idx, self.weights[term_idx], len(texts))
            return pa.array(sigmoid(self.bias + weight_sums))

        return apply_text_kernel(score_batch, "double")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score`` >= 0.5, else 0).

        Each row is scored independently on its full text, without a shuffle. Null and empty texts
        get the same score as a text with no weighted terms. Empty input gives empty output.
        """
        scored = docs.withColumn("score", self._probability())
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, leaving the rest unchanged."""
        return docs.filter(self._probability() < THRESHOLD)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        array_fields = {"terms": self.terms.tolist(), "weights": self.weights.tolist()}
        write_json_document(spark, path, vars(self) | array_fields)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        payload = read_json_document(spark, path)
        if payload is None:
            raise FileNotFoundError(f"{path} holds no toxicity model")
        terms = np.array(payload["terms"], np.uint64)
        weights = np.array(payload["weights"])
        return cls(terms, weights, payload["bias"], payload["voters"])


def _fit_logistic(
    feature_rows: list[np.ndarray], targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression to soft targets by damped Newton coordinate descent.

    ``feature_rows[i]`` holds the indices of the rows that contain feature ``i``.
    """
    weights, bias = np.zeros(len(feature_rows)), -1.0
    log_odds = np.full(len(targets), bias)
    order = sorted(
        range(len(feature_rows)), key=lambda feature: -len(feature_rows[feature])
    )
    for _ in range(NB_SWEEPS):
        probs = sigmoid(log_odds)
        step = np.clip(
            (targets - probs).sum() / (probs @ (1 - probs) + L2_PENALTY), -1, 1
        )
        bias, log_odds = bias + step, log_odds + step
        for feature in order:
            rows = feature_rows[feature]
            weight = weights[feature]
            if not len(rows):
                break
            probs = sigmoid(log_odds[rows])
            hessian = probs @ (1 - probs)
            rho = hessian * weight + (targets[rows] - probs).sum()
            optimum = (rho - max(-L1_PENALTY, min(L1_PENALTY, rho))) / (
                hessian + L2_PENALTY
            )
            step = max(-1, min(1, optimum - weight))
            weights[feature] += step
            log_odds[rows] += step
    return weights, float(bias)


def _draw(column: str) -> Column:
    """Hash the column to a value in [0, 1] for deterministic sampling."""
    return F.xxhash64(column) / 2.0**64 + 0.5


def _mine_voters_from_sample(
    docs: DataFrame, labels: DataFrame, nb_labels: int, max_labels: int
) -> list[Voter]:
    sampled_labels = (
        labels.filter(_draw("doc_id") <= max_labels / nb_labels)
        .orderBy(_draw("doc_id"))
        .limit(max_labels)
    )
    return mine_voters(materialize(docs.join(F.broadcast(sampled_labels), "doc_id")))


def _fit_to_votes(
    docs: DataFrame, labels: DataFrame, ensemble: VoterEnsemble
) -> tuple[LabelModel, pa.Table]:
    """Fit the label model on all documents and return it with the vote pattern counts.

    Counts are grouped by label, so there are at most three rows per vote pattern.
    """
    vote_counts = (
        docs.select("doc_id", apply_text_kernel(ensemble.vote, "long").alias("votes"))
        .join(labels, "doc_id", "left")
        .groupBy("votes", F.coalesce("label", F.lit(UNLABELLED)).alias("label"))
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("label", "ascending")])
    )
    bitmasks, known_labels, counts = (
        vote_counts[name].to_numpy() for name in ("votes", "label", "count")
    )
    polarities = np.array([voter.polarity for voter in ensemble.voters])
    return (
        fit_label_model(ensemble.unpack(bitmasks), counts, known_labels, polarities),
        vote_counts,
    )


def _fit_classifier(
    sample: DataFrame, ensemble: VoterEnsemble, max_rows: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit weights for the voters' terms and other terms associated with a high ``posterior``."""
    is_toxic = F.col("posterior") >= THRESHOLD
    extra_terms = find_discriminative_terms(sample, is_toxic, FEATURE_PRECISION)
    vocabulary = KeySet(np.concatenate([ensemble.terms.keys, extra_terms]))

    def extract_features(texts: pa.Array) -> pa.Array:
        doc_idx, term_idx = match_known_terms(vocabulary, texts)
        offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), term_idx.astype(np.int32)
        )

    features_col = apply_text_kernel(extract_features, "array<int>").alias("features")
    train_df = (
        sample.select("draw", "posterior", features_col)
        .orderBy("draw", "features")
        .limit(max_rows)
    )
    table = train_df.toArrow()
    features = table["features"].combine_chunks()
    feature_idx = features.flatten().to_numpy()
    row_idx = features.value_parent_indices().to_numpy()
    ends = np.cumsum(np.bincount(feature_idx, minlength=len(vocabulary.keys)))
    feature_rows = np.split(row_idx[np.argsort(feature_idx, kind="stable")], ends)[:-1]
    return vocabulary.keys, *_fit_logistic(feature_rows, table["posterior"].to_numpy())


def _summarize_voters(
    ensemble: VoterEnsemble, model: LabelModel, vote_counts: pa.Table
) -> list[dict[str, Any]]:
    nb_fired = vote_counts["count"].to_numpy() @ ensemble.unpack(
        vote_counts["votes"].to_numpy()
    )
    precisions = model.precisions().tolist()
    correlations = model.correlations().tolist()
    return [
        {
            "name": voter.name,
            "nb_fired": int(nb_fired[i]),
            "accuracy": precisions[i] if voter.polarity > 0 else 1 - precisions[i],
            "depends_on": ensemble.voters[parent].name if parent >= 0 else None,
            "correlation": correlations[i][parent] if parent >= 0 else None,
        }
        for i, (voter, parent) in enumerate(zip(ensemble.voters, model.parents))
    ]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] | None = None,
    sample_size: int = SAMPLE_SIZE,
    max_mining_labels: int = MAX_MINING_LABELS,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, with optional ``labels`` (``doc_id, toxic``).

    Labels are used to mine lexicons that extend ``voters`` and to supervise the label model. Label
    rows with a null id or value are ignored, and conflicting labels for an id resolve to toxic. A
    model trained on an empty corpus never predicts toxic.

    The label model is fitted on the votes and labels of all rows. Lexicons are mined from at most
    ``max_mining_labels`` labelled ids and the classifier is fitted on at most ``sample_size``
    distinct texts. Both are sampled by hash, so the corpus is only scanned, never shuffled.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", sanitize_text())
    if labels is None:
        labels = spark.range(0).selectExpr("id AS doc_id", "0 AS toxic")
    with scratch_scope(spark):
        labels, nb_labels = materialize_with_count(
            labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("label"))
        )
        mined_voters = (
            _mine_voters_from_sample(docs, labels, nb_labels, max_mining_labels)
            if nb_labels
            else []
        )
        ensemble = VoterEnsemble(
            [*(default_voters() if voters is None else voters), *mined_voters]
        )
        label_model, vote_counts = _fit_to_votes(docs, labels, ensemble)

        def compute_posterior(texts: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(ensemble.unpack(ensemble.vote(texts).to_numpy()))
            )

        sample_fraction = sample_size / max(
            int(vote_counts["count"].to_numpy().sum()), 1
        )
        sample = materialize(
            docs.select("text", _draw("text").alias("draw"))
            .filter(F.col("draw") <= sample_fraction)
            .distinct()
            .withColumn("posterior", apply_text_kernel(compute_posterior, "double"))
        )
        classifier = _fit_classifier(sample, ensemble, sample_size)
    return ToxicityModel(
        *classifier, _summarize_voters(ensemble, label_model, vote_counts)
    )
