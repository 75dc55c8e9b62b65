"""Tests that lookup-based weighted sampling matches NumPy's search-based sampling."""

import numpy as np
import pytest

from cohortloom.functions.lottery import WeightedSampler


@pytest.mark.parametrize(
    "weights", [[1], [1] * 8, [0, 3, 0, 0, 1, 0], [1] * 900 + [170.5] * 700]
)
def test_weighted_sampler_matches_numpy_choice(weights):
    probabilities = np.divide(weights, sum(weights))
    expected = np.random.default_rng(4).choice(
        len(probabilities), 50_000, p=probabilities
    )
    assert np.array_equal(
        WeightedSampler(probabilities).draw(50_000, np.random.default_rng(4)), expected
    )
