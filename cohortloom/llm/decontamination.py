"""Benchmark contamination detection using approximate word-level matching.

An item that allows ``k`` word edits is split into ``k + 1`` pieces. By the pigeonhole principle,
every true match contains at least one piece unchanged. Documents are scanned for the pieces, and
only the words around a hit are compared with the item, using Myers' bit-parallel edit distance.
Overlapping passages of each item are searched for in the same way to detect partial matches.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import ROW_BYTES, concat_ranges, apply_text_kernel
from cohortloom.llm.documents import row_key, unused_column_name, sanitize_text
from cohortloom.llm.words import KeySet, split_normalized_words, ngram_hashes
from cohortloom.operators.ordering import with_running_totals
from cohortloom.runtime import materialize

MAX_KEY_WORDS = 8
BLOCK_BYTES = 8 << 20

_MATCH_FIELDS = ("distance", "item_id", "start_word", "end_word")
_MATCH = pa.struct({"in_part": pa.bool_(), **dict.fromkeys(_MATCH_FIELDS, pa.int64())})
_MATCHES_TYPE = (
    f"array<struct<in_part: boolean, {', '.join(f'{n}: long' for n in _MATCH_FIELDS)}>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for contamination matching. Case, punctuation and whitespace are ignored.

    An item matches if the word-level edit distance is at most ``error_rate`` times its word count.
    It matches *partially* if the same holds for one of its passages, which are ``passage_words``
    long and start every ``passage_step`` words. The defaults detect any 13 consecutive words of an
    item; without ``passage_words``, only full items are matched. Items shorter than
    ``least_words`` are skipped because they would match by chance.
    """

    error_rate: float = 0.2
    least_words: int = 4
    passage_words: int | None = 14
    passage_step: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 <= self.error_rate <= 0.5
            or min(self.least_words, self.passage_step) < 1
        ):
            raise ValueError(
                "error_rate must lie from 0 to 0.5, and word counts be positive"
            )

    def patterns(
        self, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's item index, word offset and length: full items, then passages."""
        full_items = np.flatnonzero(lengths >= self.least_words)
        passage_size = self.passage_words or 0
        long_items = (
            full_items[lengths[full_items] > passage_size]
            if passage_size
            else full_items[:0]
        )
        counts = -((passage_size - lengths[long_items]) // self.passage_step) + 1
        passage_items = np.repeat(long_items, counts)
        starts = np.minimum(
            concat_ranges(counts) * self.passage_step,
            lengths[passage_items] - passage_size,
        )
        sizes = np.append(
            lengths[full_items], np.full(len(passage_items), passage_size)
        )
        return (
            np.append(full_items, passage_items),
            np.append(np.zeros_like(full_items), starts),
            sizes,
        )


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Each distance matrix column is stored as bit vectors of its +1 and -1 deltas (Myers, JACM 1999).
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _candidate_ranges(
    candidate_starts: set[int], length: int, max_edits: int
) -> list[list[int]]:
    """Return merged ranges covering all matches that begin near ``candidate_starts``."""
    merged: list[list[int]] = []
    for candidate in sorted(candidate_starts):
        start = max(candidate - max_edits, 0)
        stop = candidate + length + max_edits
        if merged and start <= merged[-1][1]:
            merged[-1][1] = stop
        else:
            merged.append([start, stop])
    return merged


class _PieceTable:
    """Lookup table for pattern pieces whose keys have the same word count."""

    def __init__(
        self, keys: np.ndarray, patterns: np.ndarray, offsets: np.ndarray
    ) -> None:
        order = np.argsort(keys, kind="stable")
        self.key_set = KeySet(keys)
        self.bounds = np.append(
            np.searchsorted(keys[order], self.key_set.keys), len(keys)
        )
        self.pieces = np.column_stack([patterns, offsets])[order]

    def pieces_of(self, key_idx: int) -> list[list[int]]:
        """Return the pattern index and offset of each piece with this key."""
        return self.pieces[self.bounds[key_idx] : self.bounds[key_idx + 1]].tolist()


class ItemIndex:
    """Inverted index of the pieces in a block of items. Long pieces are keyed by their prefix."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self.item_ids = items["item_id"].to_pylist()
        self.words, bounds, *_ = split_normalized_words(items["text"].combine_chunks())
        self.items, starts, self.lengths = config.patterns(np.diff(bounds))
        self.starts = bounds[self.items] + starts
        self.in_part = self.lengths < np.diff(bounds)[self.items]
        self.budgets = np.floor(self.lengths * config.error_rate + 1e-9).astype(
            np.int64
        )
        nb_pieces = self.budgets + 1
        pattern_idx = np.repeat(np.arange(len(nb_pieces)), nb_pieces)
        piece_idx = concat_ranges(nb_pieces)
        offset, end = (
            self.lengths[pattern_idx] * n // nb_pieces[pattern_idx]
            for n in (piece_idx, piece_idx + 1)
        )
        key_lengths = np.minimum(end - offset, MAX_KEY_WORDS)
        self.tables = {}
        for length in np.unique(key_lengths).tolist():
            mask = key_lengths == length
            keys = ngram_hashes(self.words, length)[
                self.starts[pattern_idx[mask]] + offset[mask]
            ]
            self.tables[length] = _PieceTable(keys, pattern_idx[mask], offset[mask])

    def _verify(
        self, number: int, candidate_starts: set[int], text: np.ndarray
    ) -> tuple | None:
        """Return the best match of pattern ``number``, or None if it exceeds the edit budget."""
        pattern = self.words[self.starts[number] :][: self.lengths[number]].tolist()
        max_edits = int(self.budgets[number])
        candidates = []
        for start, stop in _candidate_ranges(candidate_starts, len(pattern), max_edits):
            distance, end = find_best_match_end(pattern, text[start:stop].tolist())
            candidates.append((distance, start + end))
        distance, end = min(candidates)
        if distance > max_edits:
            return None
        window = text[max(end - len(pattern) - distance, 0) : end]
        _, length = find_best_match_end(pattern[::-1], window[::-1].tolist())
        item_id = self.item_ids[self.items[number]]
        return bool(self.in_part[number]), distance, item_id, end - length, end

    def _first_matches(
        self, starts_by_pattern: dict[int, set[int]], text: np.ndarray
    ) -> list[tuple]:
        """Return one match per item, taken from its first matching pattern."""
        matches_by_item = {}
        for pattern_idx in sorted(starts_by_pattern):
            item = self.items[pattern_idx]
            if item not in matches_by_item and (
                match := self._verify(pattern_idx, starts_by_pattern[pattern_idx], text)
            ):
                matches_by_item[item] = match
        return list(matches_by_item.values())

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        words = split_normalized_words(texts)
        hits = defaultdict(list)
        for length, table in self.tables.items():
            positions, key_indices = table.key_set.find(
                ngram_hashes(words.hashes, length)
            )
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            for text_idx, position, key_idx in zip(
                text_indices.tolist(), positions.tolist(), key_indices.tolist()
            ):
                hits[text_idx].append((table, position, key_idx))
        results = []
        for text_idx, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
            starts_by_pattern = defaultdict(set)
            for table, position, key_idx in hits.get(text_idx, ()):
                for pattern_idx, offset in table.pieces_of(key_idx):
                    starts_by_pattern[pattern_idx].add(position - start - offset)
            results.append(
                self._first_matches(starts_by_pattern, words.hashes[start:stop])
            )
        return pa.array(results, pa.list_(_MATCH))


def _item_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield benchmark items in blocks that exceed ``BLOCK_BYTES`` by at most one item."""
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text())
    size = F.octet_length("text") + ROW_BYTES
    nb_blocks = math.ceil((items.agg(F.sum(size)).first()[0] or 0) / BLOCK_BYTES)
    if nb_blocks <= 1:
        yield items.toArrow()
        return
    items_with_totals = with_running_totals(items, ["item_id", "text"], {"size": size})
    for block in range(1, nb_blocks + 1):
        block_items = items_with_totals.filter(
            F.ceil(F.col("size_upto") / BLOCK_BYTES) == block
        )
        yield block_items.select(*items.columns).toArrow()


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, name: str
) -> DataFrame:
    """Add matches as column ``name``. A task holds one item block; each block costs one scan."""
    indexes = (ItemIndex(items, config) for items in _item_blocks(benchmark))
    match_exprs = (apply_text_kernel(index.matches, _MATCHES_TYPE) for index in indexes)
    matches = next(match_exprs)
    temp_col = unused_column_name(docs.withColumn(name, F.lit(0)))
    extra_matches = [
        materialize(docs.select(row_key(), F.explode(expr))) for expr in match_exprs
    ]
    if extra_matches:
        matches_by_row = (
            reduce(DataFrame.union, extra_matches)
            .groupBy("row")
            .agg(F.collect_set("col"))
        )
        matches_by_row = matches_by_row.toDF("row", "matches").select(
            F.struct("*").alias(temp_col)
        )
        docs = docs.join(matches_by_row, row_key() == F.col(temp_col)["row"], "left")
        matches = F.concat(matches, F.coalesce(F.col(temp_col)["matches"], F.array()))
    return docs.withColumn(name, F.sort_array(F.array_distinct(matches))).drop(temp_col)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``matches``, the ``benchmark`` items (``item_id, text``) found in each row's full text.

    Each match has an ``in_part`` flag, the edit ``distance``, the ``item_id``, and the
    ``start_word`` and ``end_word`` of the closest span (the first on ties). A partial match refers
    to the item's first matching passage. Full matches sort first, then lower distances.

    Null items never match, and duplicate items count once. Null or empty texts and empty
    benchmarks produce no matches. Rows are evaluated independently, with no shuffle if the items
    fit in one block. Empty input gives empty output.
    """
    return _with_matches(docs, benchmark, config, "matches")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows where ``find_benchmark_items`` finds a match, leaving the rest unchanged."""
    matches_col = unused_column_name(docs)
    return (
        _with_matches(docs, benchmark, config, matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )
