"""Lexicon and regex labelling functions (voters) for toxicity. Their accuracies are learned.

A lexicon is a set of *terms*. A term is the hash of a word, a stem (a word's byte prefix), or a
burst (a word or stem that is repeated in a text with a high relative frequency). A few English
word lists are built in; other lexicons are mined from labelled documents in any language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import concat_ranges, run_starts
from cohortloom.llm.tallies import count_keys
from cohortloom.llm.words import BYTE_MASKS, KeySet, mix64, split_normalized_words
from cohortloom.runtime import materialize_with_metrics

STEM_BYTES = range(4, 9)
BURST_SHARE = 0.005
TERM_KINDS = ("words", "stems", "bursts")
MIN_DOCUMENTS = 3
LEXICON_PRECISION = 0.7
NOMINATIONS_PER_DOCUMENT = 3
TIERS = 3
MAX_VOTERS = 20

# Abusive English words by category, plus courtesy words, which indicate non-toxic text.
WORD_LISTS = {
    "insults": "cretin dimwit dumb fool idiot idiots imbecile jerk loser moron morons stupid",
    "contempt": "despicable disgusting filth garbage pathetic scum trash vermin vile worthless",
    "profanity": "asshole bastard bitch bullshit crap fuck fucking shit",
    "courtesy": "appreciate grateful kindly please sorry thank thanks welcome",
}
# RE2 patterns for hostile phrasing and style.
PATTERNS = {
    "attack": r"(?i)\b(you('re| are) (such an?|nothing|a joke)|shut up|(nobody likes|hate) you)\b",
    "threat": r"(?i)\b((kill|hurt|destroy) you(rself)?|you (should|deserve to) die|go to hell)\b",
    "masking": r"(?i)\b[a-z][*#@$%]{2,}[a-z]",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!|!!!",
}

# Bit layout, from low to high: hash, term kind, then room for the document index within a chunk.
_HASH_BITS = 48
_TERM_BITS = 50


class Voter(NamedTuple):
    """A labelling function that votes toxic (non-toxic if ``polarity`` is -1) or abstains.

    It fires when a text matches ``pattern`` or contains at least ``least_hits`` of its ``terms``.
    """

    name: str
    terms: np.ndarray = np.zeros(0, np.uint64)
    pattern: str = ""
    polarity: int = 1
    least_hits: int = 1


def word_list_voter(name: str, words: str, polarity: int = 1) -> Voter:
    """Build a voter that fires on a whole-word match with any of ``words``."""
    return Voter(
        name,
        _encode_terms(split_normalized_words(pa.array([words])).hashes, "words"),
        polarity=polarity,
    )


def default_voters() -> list[Voter]:
    """Return the built-in voters, which need no labelled data."""
    lexicon_voters = [
        word_list_voter(n, w, -1 if n == "courtesy" else 1)
        for n, w in WORD_LISTS.items()
    ]
    return lexicon_voters + [
        Voter(name, pattern=pattern) for name, pattern in PATTERNS.items()
    ]


def _encode_terms(hashes: np.ndarray, kind: str) -> np.ndarray:
    return hashes >> (64 - _HASH_BITS) | TERM_KINDS.index(kind) << _HASH_BITS


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, term) pairs as parallel arrays."""
    words = split_normalized_words(texts)
    doc_bits = words.owners().view(np.uint64) << _TERM_BITS
    pairs = [doc_bits | _encode_terms(words.hashes, "words")]
    for length in STEM_BYTES:
        long_word_idx = np.flatnonzero(words.lengths > length)
        stems = mix64(words.first_bytes[long_word_idx] & BYTE_MASKS[length])
        pairs.append(doc_bits[long_word_idx] | _encode_terms(stems, "stems"))
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    doc_idx = (pairs >> _TERM_BITS).view(np.int64)
    terms = pairs & (2**_TERM_BITS - 1)
    burst_idx = np.flatnonzero(
        counts >= np.maximum(BURST_SHARE * np.diff(words.bounds), 2)[doc_idx]
    )
    burst_terms = _encode_terms(mix64(terms[burst_idx]), "bursts")
    return np.append(doc_idx, doc_idx[burst_idx]), np.append(terms, burst_terms)


def match_known_terms(
    vocabulary: KeySet, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (document index, term index) pairs for the terms found in ``vocabulary``."""
    doc_idx, terms = extract_terms(texts)
    match_idx, term_idx = vocabulary.find(terms)
    order = np.lexsort((term_idx, doc_idx[match_idx]))
    return doc_idx[match_idx[order]], term_idx[order]


def find_discriminative_terms(
    docs: DataFrame, is_toxic: Column, min_precision: float
) -> np.ndarray:
    """Return all terms significantly associated with toxicity, most significant first.

    A term's log-likelihood ratio must reach a threshold corrected for multiple comparisons. Each
    term kind has its own threshold, as there are far fewer bursts than words.
    """
    counts = count_keys(docs, lambda texts: [extract_terms(texts)], is_toxic)
    kind = F.shiftright("key", _HASH_BITS).cast("int")
    counts, metrics = materialize_with_metrics(
        counts.filter(F.col("total") >= MIN_DOCUMENTS),
        nb_terms=F.struct(
            *(F.count_if(kind == kind_id) for kind_id in range(len(TERM_KINDS)))
        ),
        base_rate=(F.zeroifnull(F.sum("marked")) + 1)
        / (F.zeroifnull(F.sum("total")) + 2),
    )
    nb_toxic = F.col("marked")
    total = F.col("total")
    base_rate = metrics["base_rate"]
    log_likelihood_ratio = sum(
        F.zeroifnull(count * F.log(count / (total * prob)))
        for count, prob in ((nb_toxic, base_rate), (total - nb_toxic, 1 - base_rate))
    )
    ranked_terms = (
        counts.filter(nb_toxic >= max(min_precision, base_rate) * total)
        .filter(
            log_likelihood_ratio
            >= F.log1p(F.lit(list(metrics["nb_terms"]))[kind] * base_rate)
        )
        .orderBy(log_likelihood_ratio.desc(), "key")
    )
    return ranked_terms.toArrow()["key"].to_numpy().view(np.uint64)


def mine_voters(labelled_docs: DataFrame) -> list[Voter]:
    """Build lexicon voters from the terms that predict ``label == 1``.

    A heavily duplicated toxic document makes all of its rare words look predictive, so each toxic
    document contributes only its top few terms of each kind. These are bucketed into tiers with
    equal shares of the selection counts, which lets the label model downweight rare terms. An
    additional voter requires two words from any tier.
    """
    is_toxic = F.col("label") == 1
    ranked_terms = find_discriminative_terms(labelled_docs, is_toxic, LEXICON_PRECISION)
    candidates = KeySet(ranked_terms)
    ranks = np.argsort(ranked_terms)

    def select_top_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        doc_idx, term_idx = match_known_terms(candidates, texts)
        kinds = candidates.keys[term_idx] >> _HASH_BITS
        rank_in_group = concat_ranges(
            np.diff(run_starts(doc_idx, kinds), append=len(doc_idx))
        )
        top_idx = np.lexsort((ranks[term_idx], kinds, doc_idx))[
            rank_in_group < NOMINATIONS_PER_DOCUMENT
        ]
        yield doc_idx[top_idx], candidates.keys[term_idx[top_idx]]

    top_term_counts = count_keys(
        labelled_docs.filter(is_toxic), select_top_terms, is_toxic
    )
    table = top_term_counts.orderBy(F.desc("total"), "key").toArrow()
    terms = table["key"].to_numpy().view(np.uint64)
    counts = table["total"].to_numpy()
    kinds = terms >> _HASH_BITS
    voters = [
        Voter(
            "two mined words", terms[kinds == TERM_KINDS.index("words")], least_hits=2
        )
    ]
    for kind_id, kind in enumerate(TERM_KINDS):
        mask = kinds == kind_id
        tiers = (
            TIERS
            * (np.cumsum(counts[mask]) - counts[mask])
            // max(counts[mask].sum(), 1)
        )
        voters += [
            Voter(f"mined {kind} {n + 1}", terms[mask][tiers == n])
            for n in np.unique(tiers)
        ]
    return voters


class VoterEnsemble:
    """A group of voters whose votes on a text are packed into a bitmask."""

    def __init__(self, voters: Sequence[Voter]) -> None:
        if not 0 < len(voters) <= MAX_VOTERS:
            raise ValueError(
                f"A panel has 1 to {MAX_VOTERS} voters, the mined ones included"
            )
        self.voters = list(voters)
        self.terms = KeySet(np.concatenate([voter.terms for voter in voters]))
        self._bits_of_term = np.zeros(len(self.terms.keys), np.int64)
        for bit, voter in enumerate(voters):
            self._bits_of_term[np.searchsorted(self.terms.keys, voter.terms)] |= (
                1 << bit
            )

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return the vote bitmask for each text."""
        bitmasks = np.zeros(len(texts), np.int64)
        doc_idx, term_idx = match_known_terms(self.terms, texts)
        for bit, voter in enumerate(self.voters):
            hits = np.bincount(
                doc_idx, self._bits_of_term[term_idx] >> bit & 1, len(texts)
            )
            fired = hits >= voter.least_hits
            if voter.pattern:
                fired |= np.asarray(pc.match_substring_regex(texts, voter.pattern))
            bitmasks[fired] |= 1 << bit
        return pa.array(bitmasks)

    def unpack(self, bitmasks: np.ndarray) -> np.ndarray:
        """Unpack votes into a boolean matrix with one row per bitmask and one column per voter."""
        return bitmasks[:, None] >> np.arange(len(self.voters)) & 1 == 1
