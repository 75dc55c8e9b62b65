"""A generative label model for weak supervision (Ratner et al., "Data Programming", 2016).

Each noisy labelling function (LF) fires or abstains depending on a latent class. LFs that are more
correlated than the class explains are connected in a Chow-Liu forest, where each also depends on
its parent, so shared evidence is not double-counted. Expectation-maximisation fits the forest and
the probabilities jointly, using only the document count for each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SMOOTHING = 0.1
MAX_ITERATIONS = 200
CONVERGENCE_TOLERANCE = 1e-6
UNLABELLED = -1
UNLABELLED_WEIGHT = 0.1


def _joint_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted counts indexed by ``class, vote of i, vote of j, i, j``."""
    one_hot = np.stack([~votes, votes]).astype(float)
    return np.array(
        [[[(a.T * weight) @ b for b in one_hot] for a in one_hot] for weight in weights]
    )


def _fit_dependency_forest(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent, or -1. An edge's gain must exceed its two-parameter BIC penalty."""
    independent = joint.sum(2, keepdims=True) * joint.sum(1, keepdims=True)
    independent /= joint.sum((1, 2), keepdims=True)
    gain = (joint * np.log(joint / independent)).sum((0, 1, 2))
    num_lfs = len(gain)
    best_gain = np.full(num_lfs, np.log1p(joint[..., 0, 0].sum()))
    parents = np.full(num_lfs, -1)
    unvisited = np.ones(num_lfs, bool)
    while unvisited.any():
        lf = np.flatnonzero(unvisited)[best_gain[unvisited].argmax()]
        unvisited[lf] = False
        improved = unvisited & (gain[lf] > best_gain)
        best_gain[improved], parents[improved] = gain[lf, improved], lf
    return parents


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``joint`` holds expected counts by class and each LF pair's votes."""

    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        log_odds = np.full(
            len(votes), np.diff(np.log(self.joint[..., 0, 0].sum((1, 2))))[0]
        )
        for lf, parent in enumerate(self.parents):
            counts = self.joint[..., lf, parent]
            if parent < 0:
                counts = counts.sum(2, keepdims=True).repeat(2, axis=2)
            log_prob_neg, log_prob_pos = np.log(counts / counts.sum(1, keepdims=True))
            log_odds += (log_prob_pos - log_prob_neg)[
                1 * votes[:, lf], 1 * votes[:, parent]
            ]
        return sigmoid(log_odds)

    def precisions(self) -> np.ndarray:
        """Return, for each LF, the probability of class 1 given that it fires."""
        fired_counts = self.joint[:, 1, 1].diagonal(axis1=1, axis2=2)
        return fired_counts[1] / fired_counts.sum(0)

    def correlations(self) -> np.ndarray:
        """Return the pooled within-class correlation for each pair of LFs."""
        both_fired = self.joint[:, 1, 1]
        class_sizes = self.joint.sum((1, 2))
        covariance = (
            both_fired
            - self.joint[:, 1].sum(1) * self.joint[:, :, 1].sum(1) / class_sizes
        ).sum(0)
        std = np.sqrt(np.maximum(covariance.diagonal(), SMOOTHING))
        return covariance / np.outer(std, std)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Fit the model to ``votes`` patterns weighted by ``counts``, initialised by majority vote.

    An LF's polarity is 1 if it votes for class 1 and -1 if against. Known labels stay fixed, and
    all patterns may be ``UNLABELLED``. If both classes have labels, the total unlabelled weight is
    capped at ``UNLABELLED_WEIGHT`` times the labelled weight. At full weight, unlabelled rows would
    bias the classes towards whatever best splits the votes, such as language (Nigam et al., 2000).
    """
    is_labelled = labels != UNLABELLED
    if {0, 1, UNLABELLED} <= set(labels.tolist()):
        weight = (
            UNLABELLED_WEIGHT * counts[is_labelled].sum() / counts[~is_labelled].sum()
        )
        counts = np.where(is_labelled, counts, counts * min(weight, 1))
    posteriors = np.where(is_labelled, labels, votes @ polarities > 0).astype(float)
    for _ in range(MAX_ITERATIONS):
        joint = (
            _joint_counts(votes, counts * np.stack([1 - posteriors, posteriors]))
            + SMOOTHING
        )
        model = LabelModel(joint, _fit_dependency_forest(joint))
        prev_posteriors = posteriors
        posteriors = np.where(is_labelled, labels, model.posterior(votes))
        if np.abs(posteriors - prev_posteriors).max(initial=0) < CONVERGENCE_TOLERANCE:
            break
    return model
