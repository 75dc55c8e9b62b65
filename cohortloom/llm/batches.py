"""Utilities for passing Arrow batches to NumPy kernels in chunks that fit the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.documents import sanitize_text

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 19
ROW_BYTES = 128

Kernel = Callable[[pa.Array], pa.Array]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit.

    The JVM and Python hold several off-heap copies of each text batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``, or holding one oversized item."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        limit_idx = np.searchsorted(
            ends, ends[start] - sizes[start] + max_size, "right"
        )
        stop = max(int(limit_idx), start + 1)
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice ``texts`` by byte size. A fixed per-row overhead also bounds the rows per chunk."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, max_bytes)


def split_into_windows(
    texts: Sequence[AnyStr], overlap: int, size: int
) -> Iterator[list[AnyStr]]:
    """Split texts so that each n-gram of ``overlap + 1`` symbols falls in exactly one window.

    A window has one slice per text, which is empty past the end of that text.
    """
    for start in range(0, max(map(len, texts)) - overlap, size):
        yield [text[start : start + size + overlap] for text in texts]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def apply_text_kernel(kernel: Kernel, return_type: str, column: str = "text") -> Column:
    """Apply ``kernel`` to full texts as a UDF. Spark broadcasts it if it holds a large model."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[chunk]) for chunk in chunk_texts(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(column))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. length - 1`` for each length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    max_bytes: int,
    payload_col: str = "",
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` into tables without splitting any group.

    Small groups are packed into tables of up to ``max_bytes`` to avoid one kernel call per
    group. ``payload_col`` names the wide column, if there is one.
    """
    remainder = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else []), batch]
        )
        starts = run_starts(*(table[key].to_numpy() for key in keys))
        sizes = np.full(len(table), ROW_BYTES)
        if payload_col:
            sizes += pc.binary_length(table[payload_col]).to_numpy()
        for groups in slice_by_size(np.add.reduceat(sizes, starts)[:-1], max_bytes):
            yield table[starts[groups.start] : starts[groups.stop]]
        remainder = table[starts[-1] :]
    if remainder:
        yield remainder
