"""Attractive and repulsive gradients of the UMAP objective (McInnes, Healy and Melville, 2018)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NEGATIVE_SAMPLES = 5
GRADIENT_LIMIT = 4.0


class LayoutGradients(NamedTuple):
    """UMAP gradients for the similarity ``1 / (1 + a * d**(2 * b))`` at embedding distance ``d``.

    Offsets are the updated point minus the other point, with coordinates on the first axis.
    Gradients are written to ``out`` if given; pass ``offsets`` as ``out`` to compute in place.
    """

    a: float
    b: float

    @classmethod
    def fit(cls, min_dist: float, spread: float) -> LayoutGradients:
        """Fit ``a`` and ``b`` to a curve that is 1 up to ``min_dist``, then decays with scale ``spread``."""
        d = np.linspace(0, 3, 300)[1:]
        target = np.exp(-np.maximum(d - min_dist / spread, 0))
        log_a, b = 0.0, 1.0
        for _ in range(50):
            curve = 1 / (1 + np.exp(log_a) * d ** (2 * b))
            jacobian = (curve * (curve - 1))[:, None] * np.column_stack(
                [d * 0 + 1, 2 * np.log(d)]
            )
            log_a, b = (log_a, b) + np.linalg.lstsq(jacobian, target - curve)[0] / 2
        return cls(
            round(float(np.exp(log_a) / spread ** (2 * b)), 6), round(float(b), 6)
        )

    def attraction(
        self, offsets: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the clipped gradient step toward a neighbor."""
        squared_dist = _squared_norms(offsets)
        squared_dist += 1e-12
        power = self._power(squared_dist)
        squared_dist *= 1 + power
        power *= -2 * self.b
        return _clip_gradients(offsets, np.divide(power, squared_dist, out=power), out)

    def repulsion(
        self, offsets: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the clipped gradient step away from a negative sample."""
        squared_dist = _squared_norms(offsets)
        power = self._power(squared_dist)
        power += 1
        squared_dist += 0.001
        squared_dist *= power
        return _clip_gradients(
            offsets, np.divide(2 * self.b, squared_dist, out=squared_dist), out
        )

    def _power(self, squared_dist: np.ndarray) -> np.ndarray:
        power = squared_dist**self.b
        power *= self.a
        return power


def _squared_norms(offsets: np.ndarray) -> np.ndarray:
    total = np.square(offsets[:1])
    for component in offsets[1:]:
        total += np.square(component)
    return total


def _clip_gradients(
    offsets: np.ndarray, coefficients: np.ndarray, out: np.ndarray | None
) -> np.ndarray:
    gradients = np.multiply(offsets, coefficients, out=out)
    return gradients.clip(-GRADIENT_LIMIT, GRADIENT_LIMIT, out=gradients)
