"""Per-word trait flags, and the quality signals and hashed features derived from them."""

from __future__ import annotations

from enum import IntFlag

import numpy as np
import pyarrow as pa

from schedule_audit.llm.arrays import (
    run_start_mask,
    hash_ngrams,
    mix64,
    parent_indices,
    segment_sums,
)
from schedule_audit.llm.corpus import Columns
from schedule_audit.llm.words import TokenizedTexts, build_byte_table

FEATURE_BITS = 16


class WordTrait(IntFlag):
    """Bit flags for a word. The first six mark the character classes it contains."""

    SMALL_LETTER = 1
    CAPITAL = 2
    OTHER_LETTER = 4
    DIGIT = 8
    SYMBOL = 16
    FULL_STOP = 32
    SHORT = 64
    STUTTER = 128
    SEEN_WORD = 256
    SEEN_PHRASE = 512


_TRAIT_PATTERNS = {
    WordTrait.SMALL_LETTER: rb"[a-z]",
    WordTrait.CAPITAL: rb"[A-Z]",
    WordTrait.OTHER_LETTER: rb"[\x80-\xFF]",
    WordTrait.DIGIT: rb"[0-9]",
    WordTrait.SYMBOL: rb"[#*$%&|<>=@^_~{}\\]",
    WordTrait.FULL_STOP: rb"[.?]",
}
_BYTE_TRAITS = sum(
    np.frombuffer(build_byte_table(pattern), np.uint8) * trait.value
    for trait, pattern in _TRAIT_PATTERNS.items()
)
_LETTER_TRAITS = WordTrait.SMALL_LETTER | WordTrait.CAPITAL | WordTrait.OTHER_LETTER
_PHRASE_WORDS = 3

_RATIO_SIGNALS = (
    "symbolic",
    "shouted",
    "plain",
    "short",
    "stops",
    "stutters",
    "repeats",
    "new",
    "prose",
)
SIGNALS_SCHEMA = ", ".join(
    ["n_words bigint", "word_length double", *(f"{s} double" for s in _RATIO_SIGNALS)]
)


def signals(texts: pa.Array) -> Columns:
    """Compute the `SIGNALS_SCHEMA` columns: word count, mean word length and word category ratios."""
    words = TokenizedTexts.of(texts)
    traits = _compute_traits(words, words.hashes())

    def has_trait(trait: WordTrait) -> np.ndarray:
        return traits & trait.value != 0

    is_all_caps = has_trait(WordTrait.CAPITAL) & ~has_trait(WordTrait.SMALL_LETTER)
    is_plain = (
        has_trait(_LETTER_TRAITS)
        & ~has_trait(WordTrait.DIGIT | WordTrait.SYMBOL)
        & ~is_all_caps
    )
    per_word = {
        "word_length": words.ends - words.starts,
        "symbolic": has_trait(WordTrait.SYMBOL),
        "shouted": is_all_caps,
        "plain": is_plain,
        "short": has_trait(WordTrait.SHORT) & is_plain,
        "stops": has_trait(WordTrait.FULL_STOP),
        "stutters": has_trait(WordTrait.STUTTER),
        "repeats": has_trait(WordTrait.SEEN_PHRASE),
        "new": ~has_trait(WordTrait.SEEN_WORD),
        "prose": is_plain & ~has_trait(WordTrait.STUTTER | WordTrait.SEEN_PHRASE),
    }
    denominators = np.maximum(words.counts, 1)
    means = {
        name: segment_sums(values, words.bounds) / denominators
        for name, values in per_word.items()
    }
    return {"n_words": words.counts, **means}


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed word and word-shape features as a sparse COO matrix (rows, columns, values).

    Values are square roots of relative term frequencies. A word's shape combines its traits with
    its last character, if that is punctuation.
    """
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    last_bytes = words.data[words.ends - 1]
    trailing_punct = np.where(
        _BYTE_TRAITS[last_bytes] & (_LETTER_TRAITS | WordTrait.DIGIT).value,
        0,
        last_bytes,
    )
    shapes = mix64(
        _compute_traits(words, hashes).astype(np.uint64) << 8 | trailing_punct
    )
    feature_indices = (np.stack([hashes, shapes]) >> 64 - FEATURE_BITS).view(np.int64)
    flat_indices = np.sort(
        parent_indices(words.counts) << FEATURE_BITS | feature_indices, axis=None
    )
    run_starts = np.flatnonzero(run_start_mask(flat_indices))
    rows = flat_indices[run_starts] >> FEATURE_BITS
    counts = np.diff(run_starts, append=len(flat_indices))
    return (
        rows,
        flat_indices[run_starts] & 2**FEATURE_BITS - 1,
        np.sqrt(counts / words.counts[rows]),
    )


def _compute_traits(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    byte_traits = np.frombuffer(
        words.data.tobytes().translate(_BYTE_TRAITS.tobytes()), np.uint8
    )
    traits = np.bitwise_or.reduceat(byte_traits, words.starts).astype(np.uint16)
    salted_hashes = hashes + mix64(parent_indices(words.counts).view(np.uint64))
    traits[words.ends - words.starts <= 3] |= WordTrait.SHORT.value
    traits[~run_start_mask(salted_hashes)] |= WordTrait.STUTTER.value
    traits[_find_duplicate_positions(salted_hashes)] |= WordTrait.SEEN_WORD.value
    traits[
        _find_duplicate_positions(hash_ngrams(salted_hashes, _PHRASE_WORDS))
    ] |= WordTrait.SEEN_PHRASE.value
    return traits


def _find_duplicate_positions(hashes: np.ndarray) -> np.ndarray:
    """Return the positions of previously seen hashes. Positions are packed into the low bits."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    return (
        sorted_keys[~run_start_mask(sorted_keys >> index_bits)] & 2**index_bits - 1
    ).view(np.int64)
