"""Cross-document line deduplication using line hashes and per-document keep bitmaps.

The 128-bit hashes of all lines are range-partitioned and sorted together with their document and
position. This avoids skew: a line found in a third of all documents spans many partitions. A single
pass over the sorted rows then flags occurrences outside the first document for each hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    as_bytes,
    chunk_texts,
    concat_ranges,
    run_starts,
    make_struct_array,
)
from cohortloom.llm.documents import (
    ROW_KEY_TYPE,
    id_sort_key,
    row_key,
    unused_column_name,
    sanitize_text,
    with_struct_fields,
)
from cohortloom.operators.joins import salted_join
from cohortloom.runtime import materialize, materialize_with_cleanup

MIN_CHARS = 10

_LINE_TYPE = f"high long, low long, row {ROW_KEY_TYPE}, position int"
_HASH = ["high", "low"]


def pack_bitmap(dropped: np.ndarray) -> bytes:
    """Encode dropped positions as a deflated bitmap (1 = keep), omitting trailing all-one bytes."""
    keep_mask = np.ones((dropped.max() // 8 + 1) * 8, bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask).tobytes(), wbits=-9)


def unpack_bitmap(bitmap: bytes, nb_lines: int) -> np.ndarray:
    """Decode a bitmap into a boolean mask of the lines to keep."""
    bits = zlib.decompress(bitmap, wbits=-9).ljust(nb_lines // 8 + 1, b"\xff")
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=nb_lines).view(bool)


def _hash_lines(
    batches: Iterator[pa.RecordBatch], least_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            lines = pc.split_pattern(batch["text"][chunk], "\n")
            normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
            eligible = np.flatnonzero(
                pc.utf8_length(normalized).to_numpy() >= least_chars
            )
            digests = b"".join(
                map(xxhash.xxh3_128_digest, as_bytes(normalized.take(eligible)))
            )
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            row_keys = batch["row"][chunk].take(
                lines.value_parent_indices().take(eligible)
            )
            positions = concat_ranges(lines.value_lengths().to_numpy())[
                eligible
            ].astype(np.int32)
            yield pa.record_batch(
                [high, low, row_keys, positions], [*_HASH, "row", "position"]
            )


def _flag_repeated_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield lines flagged as ``repeated``, plus all rows for each batch's first and last hash.

    These boundary hashes may continue in other batches or partitions, so they are resolved later.
    """
    for batch in batches:
        high, low, doc_keys = (batch[name].to_numpy() for name in (*_HASH, "holder"))
        starts = run_starts(high, low)
        group_start = np.repeat(starts, np.diff(starts, append=len(batch)))
        repeated = doc_keys != doc_keys[group_start]
        at_boundary = (group_start == 0) | (group_start == starts[-1])
        yield batch.append_column("repeated", pa.array(repeated)).filter(
            repeated | at_boundary
        )


def _find_duplicate_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    hash_lines = partial(_hash_lines, least_chars=least_chars)
    lines = materialize(
        docs.select(row_key(), sanitize_text()).mapInArrow(hash_lines, _LINE_TYPE)
    )
    sort_cols = [*_HASH, "holder", "position"]
    flagged = materialize(
        lines.withColumn("holder", id_sort_key("row.doc_id"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            _flag_repeated_lines, f"{_LINE_TYPE}, holder long, repeated boolean"
        )
    )
    boundary_rows = flagged.filter("NOT repeated")
    first_docs = boundary_rows.groupBy(*_HASH).agg(F.min("holder").alias("owner"))
    boundary_dups = salted_join(boundary_rows, first_docs, _HASH, "holder").filter(
        "holder != owner"
    )
    return (
        flagged.filter("repeated")
        .unionByName(boundary_dups.drop("owner"))
        .select("row", "position")
    )


def _pack_bitmaps(dropped: pa.Array) -> pa.Array:
    return pa.array(
        [pack_bitmap(lines.values.to_numpy()) for lines in dropped], pa.binary()
    )


def build_keep_bitmaps(docs: DataFrame, least_chars: int = MIN_CHARS) -> DataFrame:
    """Return the ``row`` key and ``keep`` bitmap of each document that has lines to drop.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing
    A-Z. A line of at least ``least_chars`` code points is kept only in the document with the
    smallest id that contains it (nulls last), including any repeats within that document. Rows
    with the same id count as one document and are not deduplicated against each other.
    """

    def build() -> DataFrame:
        duplicates_by_row = _find_duplicate_lines(docs, least_chars).groupBy("row")
        positions = duplicates_by_row.agg(F.collect_set("position").alias("positions"))
        pack_udf = F.arrow_udf(_pack_bitmaps, "binary")
        return positions.select("row", pack_udf("positions").alias("keep"))

    return materialize_with_cleanup(docs.sparkSession, build)


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    results = []
    for chunk in chunk_texts(texts.fill_null("")):
        filtered_texts, counts = [], []
        for text, bitmap in zip(as_bytes(texts[chunk]), bitmaps[chunk].to_pylist()):
            kept_lines = lines = (text or b"").split(b"\n")
            if bitmap:
                kept_lines = list(compress(lines, unpack_bitmap(bitmap, len(lines))))
                text = b"\n".join(kept_lines)
            filtered_texts.append(text)
            counts.append((len(lines), len(lines) - len(kept_lines)))
        n_lines, n_dropped = np.array(counts).T
        text = pa.array(filtered_texts, pa.binary()).cast(pa.string())
        results.append(
            make_struct_array(text=text, n_lines=n_lines, n_dropped=n_dropped)
        )
    return pa.concat_arrays(results)


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = True
) -> DataFrame:
    """Filter each ``text`` by its bitmap, optionally adding input ``n_lines`` and ``n_dropped``."""
    temp_col = unused_column_name(docs)
    bitmaps = bitmaps.select(F.struct("row", "keep").alias(temp_col))
    joined = docs.join(bitmaps, row_key() == F.col(temp_col)["row"], "left")
    filter_udf = F.arrow_udf(_filter_lines, "text string, n_lines long, n_dropped long")
    filtered = filter_udf(F.make_valid_utf8("text"), F.col(temp_col)["keep"])
    fields = filtered if with_counts else F.struct(filtered["text"].alias("text"))
    return with_struct_fields(joined, fields).drop(temp_col)


def drop_repeated_lines(
    docs: DataFrame, least_chars: int = MIN_CHARS, with_counts: bool = True
) -> DataFrame:
    """Deduplicate lines across documents using ``build_keep_bitmaps`` and ``apply_bitmaps``.

    Every row and its other columns are preserved, even if all its lines are dropped. Null or empty
    text counts as one empty line and is left unchanged. Empty input produces empty output.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, least_chars), with_counts)
