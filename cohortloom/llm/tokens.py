"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortloom.llm.batches import chunk_texts
from cohortloom.llm.documents import sanitize_text

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization regex, and the bytes that map to their own code point in the
# vocabulary. All other bytes map to code points starting at 256.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LONG_RUN = r"\S{1000}|\s{1000}"

_PIECE_TYPE = "doc_id long, piece int, start long, length long, ids binary"


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Return merge ranks for a plain byte-level BPE with ids in merge order, otherwise None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model.get("dropout")
        )
    )
    if not is_plain_bpe:
        return None
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    unprintable = sorted(set(range(256)) - set(_PRINTABLE))
    char_to_byte = {chr(b): b for b in _PRINTABLE} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }
    ids = [model["vocab"].get(token) for token in [*char_to_byte, *merged]]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in zip([*char_to_byte, *merged], ids)
    }


class Encoder:
    """Encodes text using a ``tokenizers`` JSON definition, without adding special tokens.

    Uses ``tiktoken`` when it produces the same ids, since it is about three times as fast. Falls
    back to ``tokenizers`` for texts that contain a special token, and for very long words, on
    which ``tiktoken`` takes quadratic time.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._definition = definition
        self._ranks = _merge_ranks(config)
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._general = self._fast = None

    def _encode_any(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _encode_plain(self, text: str) -> np.ndarray:
        if self._fast is None:
            self._fast = tiktoken.Encoding(
                "byte-level",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._fast.encode_to_numpy(text, disallowed_special=())

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        has_long_run = pc.match_substring_regex(
            texts.cast(pa.large_binary()), _LONG_RUN
        )
        for text, needs_fallback in zip(texts.to_pylist(), has_long_run.to_pylist()):
            if (
                needs_fallback
                or not self._ranks
                or any(special in text for special in self._specials)
            ):
                yield self._encode_any(text)
            else:
                yield self._encode_plain(text)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    most_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents and return one ``doc_id, piece, start, length, ids`` row per piece.

    ``ids`` holds little-endian 32-bit integers. Each text is tokenized in full and followed by
    ``eos_token_id``, so a null or empty text yields one token. Only documents longer than
    ``most_tokens`` are split: the first piece holds the remainder and the rest are full length.
    Rows are processed independently, even if ``doc_id`` is null or duplicated. Other columns are
    ignored. The tokenizer file is read on the driver, by default from the directory set in the
    ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    encoder = Encoder(tokenizer_path.read_text(encoding="utf-8"))

    def generate_pieces(texts: pa.Array) -> Iterator[tuple[int, int, int, int, bytes]]:
        for row, token_ids in enumerate(encoder.encode(texts)):
            ids = np.append(token_ids, eos_token_id).astype("<u4")
            ends = range((len(ids) - 1) % most_tokens + 1, len(ids) + 1, most_tokens)
            for piece, (start, end) in enumerate(pairwise([0, *ends])):
                yield row, piece, start, end - start, ids[start:end].tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                rows, piece, *other_cols = map(
                    pa.array, zip(*generate_pieces(batch["text"][chunk]))
                )
                columns = [
                    batch["doc_id"][chunk].take(rows),
                    piece.cast(pa.int32()),
                    *other_cols,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        tokenize_batches, _PIECE_TYPE
    )
