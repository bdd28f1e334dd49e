"""Vectorised word tokenization and hashing, without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from schedule_audit.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    sizes_to_offsets,
    unpack_binary_array,
    sliding_uint64,
    mix64,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_byte_table(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and the rest to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Byte classes for word characters. Neither splits a multi-byte UTF-8 character.
NON_SPACE_TABLE = build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC_TABLE = build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch. Word `i` is `data[starts[i]:ends[i]]`; `bounds` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes = NON_SPACE_TABLE) -> TokenizedTexts:
        """Tokenize each text into maximal runs of bytes in `alphabet`."""
        data, offsets = unpack_binary_array(texts)
        is_word_byte = np.frombuffer(
            b"\0" + data.tobytes().translate(alphabet) + b"\0", bool
        )
        prev_in_word = is_word_byte[:-1]
        next_in_word = is_word_byte[1:]
        continues_word = prev_in_word & next_in_word
        continues_word[offsets] = False
        starts = np.flatnonzero(next_in_word ^ continues_word)
        ends = np.flatnonzero(prev_in_word ^ continues_word)
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, offsets).take(
            np.arange(0, 2 * len(self.starts), 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(long_words), tail_counts)
        tail_chunks = chunks[self.starts[word_indices] + offsets]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        tail_chunks = mix64(tail_chunks + offsets.view(np.uint64) * GOLDEN_RATIO)
        hashes[long_words] += np.add.reduceat(
            tail_chunks, sizes_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN_RATIO)
