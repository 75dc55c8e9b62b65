"""Vectorized word splitting and 64-bit hashing that avoids creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.llm.batches import as_bytes, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

BYTE_MASKS = np.array([(1 << 8 * nb_bytes) - 1 for nb_bytes in range(9)], np.uint64)

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_NOT_PUNCTUATION = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
# Matches a character from an unspaced script (captured as its own word), or non-ASCII punctuation.
_WIDE_BREAK = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pN\pM]"


class Words(NamedTuple):
    """Flattened words for a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def _split_words(texts: list[bytes], is_word_byte: bytes) -> Words:
    data = b" ".join([b"", *texts, b" " * 8])
    in_word = np.frombuffer(data.translate(is_word_byte), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_bytes = uint64_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_bytes + lengths.view(np.uint64) * GOLDEN_GAMMA)

    long_word_idx = np.flatnonzero(lengths > 8)
    nb_blocks = (lengths[long_word_idx] - 1) >> 3
    word_idx = np.repeat(long_word_idx, nb_blocks)
    offset = 8 * concat_ranges(nb_blocks) + 8
    blocks = uint64_view[starts[word_idx] + offset]
    blocks &= BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
    np.add.at(hashes, word_idx, mix64(blocks - offset.view(np.uint64) * GOLDEN_GAMMA))

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(hashes, np.searchsorted(starts, text_starts), first_bytes, lengths)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    return _split_words(as_bytes(texts), _NOT_SPACE)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, or single characters in unspaced scripts."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_BREAK, r" \1 ")
    return _split_words(as_bytes(normalized), _NOT_PUNCTUATION)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of each complete sliding window of ``ngram_size`` words."""
    nb_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = np.zeros(nb_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + nb_ngrams]
    return ngrams


class KeySet:
    """A sorted set of hashes with a bitmap prefilter, optimized for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys.astype(np.uint64))
        self._mask = (1 << min(len(self.keys).bit_length() + 8, 26)) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[self.keys.view(np.int64) & self._mask] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``probes`` and their indices in ``keys``."""
        candidate_idx = np.flatnonzero(
            self._occupied[probes.view(np.int64) & self._mask]
        )
        key_idx = np.minimum(
            np.searchsorted(self.keys, probes[candidate_idx]), len(self.keys) - 1
        )
        is_match = self.keys[key_idx] == probes[candidate_idx]
        return candidate_idx[is_match], key_idx[is_match]
