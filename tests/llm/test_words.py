"""Word hashes are equal if and only if the words are equal."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm.words import KeySet, split_on_whitespace

FRAGMENTS = ["a", "b", "aaaaaaaa", "bbbbbbbb", "é", "\0", "\x1c", " ", "\v", "\n"]


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_hashes_map_one_to_one_to_words(texts):
    words_per_text = [text.encode().split() for text in texts]
    words = sum(words_per_text, [])
    result = split_on_whitespace(pa.array(texts, pa.string()))
    assert result.bounds.tolist() == [0, *accumulate(map(len, words_per_text))]
    assert len(set(zip(words, result.hashes, strict=True))) == len(set(words))
    assert len(set(result.hashes)) == len(set(words))


@settings(database=None, deadline=None)
@given(*[st.lists(st.sampled_from([0, 1, 2**40, 2**40 + 1, 2**63, 2**64 - 1]))] * 2)
def test_key_set_finds_its_members(keys, probes):
    key_set = KeySet(np.array(keys, np.uint64))
    probe_indices, key_indices = key_set.find(np.array(probes, np.uint64))
    expected = [(i, probe) for i, probe in enumerate(probes) if probe in keys]
    assert (
        list(zip(probe_indices.tolist(), key_set.keys[key_indices].tolist()))
        == expected
    )
