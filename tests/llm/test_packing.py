"""Packed sequences contain every token exactly once and respect all three capacity limits."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortloom.llm import packing
from cohortloom.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    pack_pieces,
)
from cohortloom.llm.queries import packed_pieces
from cohortloom.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize_into_pieces
from tests.compare import assert_rows
from tests.llm import corpora


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def compute_expected_token_ids(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def compute_expected_pieces(rows, max_tokens=2048):
    for (doc_id, _), ids in zip(
        rows, compute_expected_token_ids(text for _, text in rows)
    ):
        remaining = np.array([*ids, 0], "<u4")
        start = 0
        piece_index = 0
        while len(remaining):
            length = len(remaining) % max_tokens or max_tokens
            yield doc_id, piece_index, start, length, remaining[:length].tobytes()
            remaining = remaining[length:]
            start = start + length
            piece_index = piece_index + 1


def validate_and_count_sequences(placements, capacity):
    """Check ``(sequence, offset, length)`` rows for gaps and overflows; return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in map(np.array, sequences.values()):
        assert (
            [lengths.sum(), len(lengths), lengths @ lengths] <= capacity.limits()
        ).all()
    return len(sequences)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    texts = [
        text[:20_000] for _, text in corpora.make_edge_case_rows() if text is not None
    ]
    texts += ["it's  \n\n  a  b<|endoftext|> c ", " " * 3000, "a\x1c\x85 b'LL"]
    texts.append("".join(f"a{chr(code_point)}1 " for code_point in range(1, 0xD000, 7)))
    encoded = Encoder(read_tokenizer_definition(name)).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == compute_expected_token_ids(texts, name)


def test_best_fit_respects_each_rule_and_capacity_limit():
    def assign_sequences(lengths, capacity, rule="residual_norm"):
        return best_fit(np.array(lengths), capacity, rule)[0].tolist()

    assert assign_sequences([6, 7, 3], SequenceCapacity(10)) == [0, 1, 1]
    assert assign_sequences([7, 6, 3], SequenceCapacity(10), "dot_product") == [0, 1, 1]
    assert assign_sequences([1, 1, 1], SequenceCapacity(10, documents=2)) == [0, 0, 1]
    assert assign_sequences([5, 5, 2], SequenceCapacity(10, attention=30)) == [0, 1, 0]


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
@pytest.mark.parametrize(
    "capacity",
    [SequenceCapacity(64), SequenceCapacity(64, 3), SequenceCapacity(64, 8, 1000)],
)
def test_packing_is_near_the_lower_bound(rule, capacity):
    lengths = -np.sort(-np.random.default_rng(0).integers(1, 31, 900))
    count = validate_and_count_sequences(
        zip(*best_fit(lengths, capacity, rule), lengths), capacity
    )
    assert count <= 1.25 * max(
        [lengths.sum(), len(lengths), lengths @ lengths] / capacity.limits()
    )


def test_pieces_round_trip_through_packed_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_PIECES", 200)
    rows = [
        (n, corpora.generate_text(n, n)) for n in range(150)
    ] + corpora.make_edge_case_rows()
    docs = corpora.add_colliding_columns(corpora.create_docs_df(spark, rows), "piece")
    capacity = SequenceCapacity(512, 4)
    packed = pack_pieces(tokenize_into_pieces(docs, most_tokens=512), capacity)
    expected = list(compute_expected_pieces(rows, 512))
    assert_rows(packed.drop("sequence_id", "offset"), expected)
    validate_and_count_sequences(
        packed.select("sequence_id", "offset", "length").collect(), capacity
    )
    spans = assemble_sequences(packed).selectExpr("ids", "inline(pieces)")
    unpacked = spans.selectExpr(
        "doc_id", "piece", "substring(ids, 4 * offset + 1, 4 * length)"
    )
    assert_rows(
        unpacked, [(doc_id, piece, ids) for doc_id, piece, _, _, ids in expected]
    )


def test_rejects_piece_exceeding_capacity(spark):
    pieces = spark.sql("VALUES (1, 0, 9) AS pieces(doc_id, piece, length)")
    with pytest.raises(ValueError, match="from 0 to 8"):
        pack_pieces(pieces, SequenceCapacity(10, attention=70))


def test_query(spark, small_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in corpora.read_parquet_rows(small_folder)
    ]
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in compute_expected_pieces(rows)
    ]
    result = packed_pieces(spark, small_folder)
    assert_rows(result.drop("sequence_id", "offset"), expected)
    count = validate_and_count_sequences(
        result.select("sequence_id", "offset", "length").collect(), SequenceCapacity()
    )
    assert count <= 1.02 * sum(piece[3] for piece in expected) / 2048 + 1
