"""Count key occurrences in texts and sum lookup table values over each text's keys.

Keys are 64-bit integers, such as word hashes or byte n-grams. The key tables grow with the corpus,
so they remain distributed in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import chunk_texts, run_starts
from cohortloom.llm.documents import ROW_KEY_TYPE, row_key, sanitize_text
from cohortloom.llm.words import GOLDEN_GAMMA
from cohortloom.runtime import materialize

KEYS_PER_TASK = 1_000_000
FREQUENT_KEYS = 1 << 21
SLOTS_PER_KEY = 8
LEVELS_PER_DOUBLING = 16

# Yields one or more batches of (text indices, keys), with one entry per key occurrence.
KeyExtractor = Callable[[pa.Array], Iterable[tuple[np.ndarray, np.ndarray]]]


class _Counter:
    """Buffers per-key counts as sorted runs and merges them when the buffer is full."""

    def __init__(self, is_marked: bool) -> None:
        self.is_marked = is_marked
        self.runs = []
        self.size = 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count ``keys``, flushing and yielding all counts if the buffer grows too large."""
        self.runs.append(np.unique(keys, return_counts=True))
        self.size += len(self.runs[-1][0])
        if self.size > KEYS_PER_TASK:
            self._merge()
            if 2 * self.size > KEYS_PER_TASK:
                yield from self.flush()

    def _merge(self) -> None:
        keys, counts = map(np.concatenate, zip(*self.runs))
        self.runs.clear()
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = run_starts(keys)
        self.runs, self.size = [
            (keys[starts], np.add.reduceat(counts[order], starts))
        ], len(starts)

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Yield the counts and clear the buffer."""
        if self.size:
            self._merge()
            (keys, counts), self.size = self.runs.pop(), 0
            columns = [keys.astype(np.int64), counts, counts * self.is_marked]
            yield pa.record_batch(columns, ["key", "total", "marked"])


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, marked: Column
) -> DataFrame:
    """Count occurrences of each ``key`` in all documents (``total``) and in ``marked`` documents.

    Each task pre-aggregates its counts, so hot keys add few rows to the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = _Counter(False), _Counter(True)
        for batch in batches:
            marked_mask = batch["marked"].to_numpy(zero_copy_only=False)
            for counter in counters:
                texts = batch["text"].filter(marked_mask == counter.is_marked)
                for chunk in chunk_texts(texts):
                    for _, keys in extract_keys(texts[chunk]):
                        yield from counter.add(keys)
        for counter in counters:
            yield from counter.flush()

    return (
        docs.select(sanitize_text(), F.coalesce(marked, F.lit(False)).alias("marked"))
        .mapInArrow(count_partition, "key long, total long, marked long")
        .groupBy("key")
        .agg(F.sum("total").alias("total"), F.sum("marked").alias("marked"))
    )


class _FrequentKeyCache:
    """A direct-mapped cache that keeps the more frequent key on a hash collision."""

    def __init__(self, frequent_keys: pa.Table, value_cols: list[str]) -> None:
        self.bits = (SLOTS_PER_KEY * max(len(frequent_keys), 1) - 1).bit_length()
        self.keys = frequent_keys["key"].to_numpy().view(np.uint64)
        self.values = [frequent_keys[name].to_numpy() for name in value_cols]

    @cached_property
    def entries(self) -> np.ndarray:
        """The key index for each slot. Built lazily in tasks, as it is larger than the table."""
        entries = np.full(1 << self.bits, len(self.keys) - 1, np.int32)
        np.minimum.at(
            entries, self._slots(self.keys), np.arange(len(self.keys), dtype=np.int32)
        )
        return entries

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> (64 - self.bits)).view(np.int64)

    def sums(
        self, texts: pa.Array, extract_keys: KeyExtractor
    ) -> list[pa.Array | np.ndarray]:
        """Return each text's key count, uncached keys, and value sums over its cached keys."""
        nb_keys = np.zeros(len(texts), np.int64)
        sums = np.zeros((len(self.values), len(texts)))
        misses, text_range = [], np.arange(len(texts) + 1)
        for text_indices, keys in extract_keys(texts):
            entries = self.entries[self._slots(keys)].astype(np.intp)
            miss_indices = np.flatnonzero(self.keys[entries] != keys)
            misses.append(
                (text_indices[miss_indices], keys[miss_indices].astype(np.int64))
            )
            bounds = np.searchsorted(text_indices, text_range)
            nonempty = np.flatnonzero(np.diff(bounds))
            nb_keys += np.diff(bounds)
            for total, values in zip(sums, self.values):
                cached_values = values[entries]
                cached_values[miss_indices] = 0
                total[nonempty] += np.add.reduceat(cached_values, bounds[nonempty])
        text_indices, keys = map(np.concatenate, zip(*misses))
        order = np.argsort(text_indices, kind="stable")
        offsets = np.searchsorted(text_indices[order], text_range).astype(np.int32)
        return [nb_keys, pa.ListArray.from_arrays(offsets, keys[order]), *sums]


def _select_frequent_keys(table: DataFrame) -> pa.Table:
    """Collect up to ``FREQUENT_KEYS`` of the most frequent keys, in descending frequency order.

    A histogram determines the cutoff. A top-k would send k rows from every partition to one task.
    """
    bucket = F.floor(LEVELS_PER_DOUBLING * F.log2("total"))
    cutoff, remaining = math.inf, FREQUENT_KEYS
    for bucket_id, count in sorted(
        table.groupBy(bucket).count().collect(), reverse=True
    ):
        if count > remaining and cutoff < math.inf:
            break
        cutoff, remaining = bucket_id, remaining - count
    frequent_keys = table.filter(bucket >= cutoff)
    rows = (
        frequent_keys if remaining >= 0 else frequent_keys.limit(FREQUENT_KEYS)
    ).toArrow()
    return rows.sort_by([("total", "descending"), ("key", "ascending")])


def sum_values(
    docs: DataFrame, extract_keys: KeyExtractor, table: DataFrame, **values: Column
) -> DataFrame:
    """Return each document's ``row`` key, ``nb_keys``, and the sum of each value over its keys.

    ``table`` must contain every ``key`` in the documents with its ``total``; ``values`` are
    expressions over its columns. Up to ``FREQUENT_KEYS`` of the most frequent keys are broadcast
    and looked up during the scan. Only the rest are shuffled, so hot keys do not skew the join.
    """
    value_cols = list(values)
    table = table.select(
        "key", "total", *(v.cast("double").alias(n) for n, v in values.items())
    )
    cache = _FrequentKeyCache(_select_frequent_keys(table), value_cols)

    def sum_cached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                columns = [
                    batch["row"][chunk],
                    *cache.sums(batch["text"][chunk], extract_keys),
                ]
                yield pa.record_batch(columns, ["row", "nb_keys", "rare", *value_cols])

    sum_schema = ", ".join(f"{name} double" for name in value_cols)
    cached_sums = materialize(
        docs.select(row_key(), sanitize_text())
        .mapInArrow(
            sum_cached,
            f"row {ROW_KEY_TYPE}, nb_keys long, rare array<long>, {sum_schema}",
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )
    rare_sums = (
        cached_sums.select("serial", F.explode("rare").alias("key"))
        .join(table, "key")
        .groupBy("serial")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in value_cols))
    )
    totals = [
        (F.col(name) + F.zeroifnull(f"rare_{name}")).alias(name) for name in value_cols
    ]
    return cached_sums.join(rare_sums, "serial", "left").select(
        "row", "nb_keys", *totals
    )
