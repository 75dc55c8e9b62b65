"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. A trigram is encoded by rotating its letter
vectors by position and multiplying them (binding). A text's profile is the sum of its trigram
vectors (bundling), and a language's prototype is the sum of its texts' profiles. The prediction is
the language whose prototype has the highest cosine similarity to the text's profile.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    chunk_texts,
    run_starts,
    make_struct_array,
    apply_text_kernel,
    split_into_windows,
)
from cohortloom.llm.documents import sanitize_text, with_struct_fields
from cohortloom.llm.words import GOLDEN_GAMMA, mix64
from cohortloom.runtime import materialize_with_count, scratch_scope
from cohortloom.sources.storage import read_json_document, write_json_document

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
WINDOW_CHARS = 1 << 21
TRIGRAMS_AT_ONCE = 512
PROFILE_BATCH_SIZE = 64

_BLANK = ord(" ")


def _normalize_letter(code_point: int) -> int:
    character = chr(code_point)
    return ord(character.lower()[0]) if character.isalpha() else _BLANK


def _count_trigrams(
    texts: Sequence[str], group_ids: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and ``trigram, group, count`` arrays, sorted by trigram and group.

    Trigrams are encoded as three-digit numbers in base ``len(alphabet)``. Non-letters are treated
    as spaces, and only trigrams with a letter in the middle are counted.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    alphabet, digits = np.unique(
        [_BLANK, *map(_normalize_letter, unique_code_points)], return_inverse=True
    )
    base = len(alphabet)
    digit_lookup = np.zeros(
        unique_code_points[-1] + 1,
        np.int32 if base**3 * num_groups < 2**31 else np.int64,
    )
    digit_lookup[unique_code_points] = digits[1:]
    letters = digit_lookup[code_points]
    groups = np.repeat(group_ids.astype(letters.dtype), [len(text) for text in texts])
    keys = (
        (letters[:-2] * base + letters[1:-1]) * base + letters[2:]
    ) * num_groups + groups[1:-1]
    keys, counts = np.unique(keys, return_counts=True)
    trigrams, groups = np.divmod(keys, num_groups)
    has_middle_letter = trigrams // base % base != 0
    return (
        alphabet,
        trigrams[has_middle_letter],
        groups[has_middle_letter],
        counts[has_middle_letter],
    )


@dataclass(frozen=True)
class ProfileSpace:
    """Random letter vectors, derived from the seed so that any Unicode script is supported."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64:
            raise ValueError("dimensions must be a positive multiple of 64")

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return one bit-packed vector per letter, eight signs per byte. A set bit encodes -1."""
        letter_seeds = mix64(
            code_points.astype(np.uint64) + np.uint64(self.seed % 2**32 << 32)
        )
        offsets = np.arange(self.dimensions // 64, dtype=np.uint64) * GOLDEN_GAMMA
        return mix64(letter_seeds[:, None] + offsets).view(np.uint8)

    def bundle(
        self, texts: Sequence[str], group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Return one profile per group by summing the trigram vectors of its texts.

        Identical trigrams are counted first, so each is encoded once and the sum is a matrix
        product. All sums are integer-valued, so the result does not depend on summation order.
        """
        profiles = np.zeros((num_groups, self.dimensions))
        for windows in split_into_windows(
            [f" {text} " for text in texts], 2, WINDOW_CHARS
        ):
            alphabet, trigrams, groups, counts = _count_trigrams(
                windows, group_ids, num_groups
            )
            bits = self.letter_bits(alphabet)
            first, second, third = (np.roll(bits, shift, axis=1) for shift in (2, 1, 0))
            starts = run_starts(trigrams)
            bounds = np.append(starts, len(trigrams))
            for offset in range(0, len(starts), TRIGRAMS_AT_ONCE):
                batch_bounds = bounds[offset : offset + TRIGRAMS_AT_ONCE + 1]
                a, b, c = np.unravel_index(
                    trigrams[batch_bounds[:-1]], (len(alphabet),) * 3
                )
                trigram_bits = np.unpackbits(
                    first[a] ^ second[b] ^ third[c], axis=1
                ).astype(np.float32)
                weights = np.zeros((num_groups, len(trigram_bits)), np.float32)
                rows = slice(batch_bounds[0], batch_bounds[-1])
                weights[
                    groups[rows], np.repeat(np.arange(len(a)), np.diff(batch_bounds))
                ] = counts[rows]
                profiles += weights.sum(axis=1, keepdims=True) - 2 * (
                    weights @ trigram_bits
                )
        return profiles


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """A language classifier with one prototype vector per language, in alphabetical order."""

    space: ProfileSpace
    languages: list[str]
    prototypes: np.ndarray

    def _classify(self, texts: pa.Array) -> pa.Array:
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        unit_prototypes = _unit(self.prototypes).T
        for start in range(0, len(texts) if self.languages else 0, PROFILE_BATCH_SIZE):
            batch = texts[start : start + PROFILE_BATCH_SIZE].to_pylist()
            profiles = self.space.bundle(batch, np.arange(len(batch)), len(batch))
            nonzero_rows = np.flatnonzero(profiles.any(axis=1))
            similarities = (_unit(profiles[nonzero_rows]) @ unit_prototypes).round(12)
            best_indices[start + nonzero_rows] = similarities.argmax(axis=1)
            scores[start + nonzero_rows] = similarities.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return make_struct_array(lang_pred=labels.take(best_indices), score=scores)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its cosine similarity as ``score``, with negatives clipped to 0.

        Each row is classified independently on its full text, without a shuffle. Ties are broken
        alphabetically. Null texts and texts without letters get ``und`` with score 0, as do all
        texts if the model has no languages. An empty input gives an empty result.
        """
        prediction = apply_text_kernel(self._classify, "lang_pred string, score double")
        return with_struct_fields(docs, prediction)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the profiles to a single JSON file."""
        prototypes = dict(zip(self.languages, self.prototypes.tolist()))
        write_json_document(
            spark, path, {"space": asdict(self.space), "prototypes": prototypes}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageProfiles:
        """Load profiles written by ``save``."""
        payload = read_json_document(spark, path)
        if payload is None:
            raise FileNotFoundError(f"{path} holds no language profiles")
        space = ProfileSpace(**payload["space"])
        prototypes = payload["prototypes"]
        vectors = np.array(list(prototypes.values())).reshape(-1, space.dimensions)
        return cls(space, list(prototypes), vectors)


def fit_language_profiles(
    docs: DataFrame, space: ProfileSpace = ProfileSpace()
) -> LanguageProfiles:
    """Fit one prototype per ``lang``. Rows with a null ``lang`` are skipped; duplicates all count.

    Each task pre-aggregates to one vector per language, regardless of the number of documents.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        profile_sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for chunk in chunk_texts(batch["text"], WINDOW_CHARS):
                encoded = batch["lang"][chunk].dictionary_encode()
                texts = batch["text"][chunk].to_pylist()
                languages = encoded.dictionary.to_pylist()
                profiles = space.bundle(
                    texts, encoded.indices.to_numpy(), len(languages)
                )
                for language, profile in zip(languages, profiles):
                    if profile.any():
                        profile_sums[language] = profile_sums.get(language, 0) + profile
                _check_language_count(len(profile_sums))
        for language, profile in profile_sums.items():
            columns = [
                pa.repeat(language, len(profile)),
                np.arange(len(profile)),
                profile,
            ]
            yield pa.record_batch(columns, ["lang", "axis", "value"])

    with scratch_scope(docs.sparkSession):
        prototype_entries, num_entries = materialize_with_count(
            docs.filter(F.col("lang").isNotNull())
            .select(F.col("lang").cast("string"), sanitize_text())
            .mapInArrow(aggregate_partition, "lang string, axis long, value double")
            .groupBy("lang", "axis")
            .agg(F.sum("value").alias("value"))
        )
        _check_language_count(num_entries // space.dimensions)
        table = prototype_entries.toArrow().sort_by(
            [("lang", "ascending"), ("axis", "ascending")]
        )
    languages = table["lang"].to_pylist()[:: space.dimensions]
    prototypes = table["value"].to_numpy().reshape(-1, space.dimensions)
    return LanguageProfiles(space, languages, prototypes)


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it the right column?"
        )
