"""Weighted random sampling from a fixed discrete distribution."""

from __future__ import annotations

import numpy as np


class WeightedSampler:
    """Sample indices with replacement, with probabilities proportional to ``chances``.

    The unit interval is split into equal-width buckets. Most map to a single index and are
    resolved by table lookup; only those containing a CDF boundary need a binary search. The
    bucket count is a power of two, so scaling introduces no rounding error.
    """

    def __init__(self, chances: np.ndarray) -> None:
        cumulative_weights = np.cumsum(chances)
        self._nb_cells = 8 << len(chances).bit_length()
        self._ends = cumulative_weights / cumulative_weights[-1] * self._nb_cells
        nb_boundaries = np.bincount(self._ends.astype(np.intp))
        self._winners = np.where(
            nb_boundaries, -1, np.cumsum(nb_boundaries, dtype=np.int32)
        )

    def draw(self, size: int, rng: np.random.Generator) -> np.ndarray:
        """Draw ``size`` independent samples."""
        uniform_samples = rng.random(size) * self._nb_cells
        indices = self._winners[uniform_samples.astype(np.intp)]
        unresolved = np.flatnonzero(indices < 0)
        indices[unresolved] = self._ends.searchsorted(
            uniform_samples[unresolved], "right"
        )
        return indices
