"""Word shingling, MinHash signatures, and pruning and verification of candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortloom.llm.batches import as_bytes, chunk_texts, run_starts, make_struct_array
from cohortloom.llm.words import GOLDEN_GAMMA, mix64, ngram_hashes, split_on_whitespace

VALUE_BYTES = 2
VALUES_PER_STEP = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least
    ``threshold``. A shingle is ``shingle_words`` consecutive words, split on whitespace and
    lowercased. A shorter text forms a single shingle, even if it has no words.

    Pairs that match in any of ``nb_bands`` bands of ``band_size`` MinHash values are candidates.
    They are pruned once their probability of reaching the threshold falls below ``tolerance``.
    With the defaults, the false negative rate is about 4e-6 at the threshold and below 1e-8 at a
    similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    nb_bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        if (1 - self.threshold**self.band_size) ** self.nb_bands > 0.01:
            raise ValueError(
                "These bands would miss links; use more bands or smaller ones"
            )

    @property
    def nb_values(self) -> int:
        """The number of MinHash values in a signature."""
        return self.nb_bands * self.band_size

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        sets = []
        for chunk in chunk_texts(texts):
            words = split_on_whitespace(pc.utf8_lower(texts[chunk]))
            ngrams = ngram_hashes(words.hashes, self.shingle_words)
            for start, stop in pairwise(words.bounds.tolist()):
                if stop - start < self.shingle_words:
                    sets.append(ngram_hashes(words.hashes[start:stop], stop - start))
                else:
                    sorted_hashes = np.sort(
                        ngrams[start : stop - self.shingle_words + 1]
                    )
                    sets.append(sorted_hashes[run_starts(sorted_hashes)])
        return sets

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return ``shingle_sets`` as Arrow lists of signed integers."""
        sets = [shingles.view(np.int64) for shingles in self.shingle_sets(texts)]
        return pa.array(sets, pa.list_(pa.int64()))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set ``fingerprint`` and low-byte MinHash ``signature``."""
        sets = self.shingle_sets(texts)
        shingles = mix64(np.concatenate(sets)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        multipliers = (
            mix64(np.arange(1, self.nb_values + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
        )
        minhashes = [
            np.minimum.reduceat(shingles * m, starts)
            for m in multipliers.astype(np.uint32)
        ]
        signatures = np.stack(minhashes, axis=1).astype(f"u{VALUE_BYTES}")
        return make_struct_array(
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=pa.array(
                [signature.tobytes() for signature in signatures], pa.binary()
            ),
        )

    def centre(self, texts: pa.Array) -> bytes:
        """Return the shingles present in more than half of the texts, packed as bytes."""
        shingles, counts = np.unique(
            np.concatenate(self.shingle_sets(texts)), return_counts=True
        )
        return shingles[2 * counts > len(texts)].tobytes()

    def is_central(self, texts: pa.Array, centres: pa.Array) -> pa.Array:
        """Flag texts close enough to their centre that any two of them must be near-duplicates."""
        similarities = []
        for shingles, packed in zip(self.shingle_sets(texts), centres):
            centre = np.frombuffer(packed.as_py(), np.uint64)
            overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
            similarities.append(overlap / (len(shingles) + len(centre) - overlap))
        return pa.array(np.array(similarities) > (1 + self.threshold) / 2)

    def least_matches(self, nb_compared: int) -> int:
        """Return the minimum matches in ``nb_compared`` values for a pair to remain a candidate.

        Under a uniform prior, ``m`` matches in ``n`` give a Beta(m + 1, n - m + 1) posterior for
        the similarity (Satuluri and Parthasarathy, VLDB 2012). Its mass above the threshold ``t``
        equals the Binomial(n + 1, t) CDF at ``m``.
        """
        trials = nb_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        posteriors = accumulate(
            math.exp(math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q)
            for m in range(nb_compared)
        )
        return sum(posterior < self.tolerance for posterior in posteriors)


class SignaturePruner:
    """Compares signatures incrementally and prunes pairs unlikely to reach the threshold."""

    def __init__(self, similarity: SimilarityConfig) -> None:
        bounds = [
            *range(0, similarity.nb_values, VALUES_PER_STEP),
            similarity.nb_values,
        ]
        self.steps = [slice(start, stop) for start, stop in pairwise(bounds)]
        self.least_matches = [
            similarity.least_matches(step.stop) for step in self.steps
        ]

    def unpack(self, signatures: pa.ChunkedArray) -> list[np.ndarray]:
        """Decode the signatures into one matrix per comparison step."""
        values = np.frombuffer(b"".join(as_bytes(signatures)), f"u{VALUE_BYTES}")
        return [
            values.reshape(len(signatures), -1)[:, step].copy() for step in self.steps
        ]

    def survivors(
        self, step_matrices: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that pass every pruning step."""
        matches = np.zeros(len(left), np.int32)
        for values, min_matches in zip(step_matrices, self.least_matches):
            is_match = values.take(left, axis=0) == values.take(right, axis=0)
            matches += is_match.view(np.uint8).sum(axis=1, dtype=np.uint8)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right


class JaccardVerifier:
    """Computes exact Jaccard similarities between shingle sets."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in sets])
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(shingle_ids, np.cumsum(self.sizes[:-1]))
        self.marked = np.zeros(len(vocabulary), bool)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's similarity. Pairs with the same ``left`` set should be adjacent."""
        overlaps = []
        for start, stop in pairwise([*run_starts(left).tolist(), len(left)]):
            left_set = self.sets[left[start]]
            self.marked[left_set] = True
            right_sets = map(self.sets.__getitem__, right[start:stop].tolist())
            overlaps += map(np.count_nonzero, map(self.marked.take, right_sets))
            self.marked[left_set] = False
        return np.array(overlaps) / (self.sizes[left] + self.sizes[right] - overlaps)
