"""Ragged array helpers for use inside tasks. Sequences are stored as flat values plus `offsets`."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Process texts in chunks of this size so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 2**18


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + size - 1` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence along the first axis. Empty sequences sum to 0."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_indices])
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), nonempty_sums.dtype)
    sums[nonempty_indices] = nonempty_sums
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. A larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Chunk texts by byte length with `chunk_by_size`, never splitting a text."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def coalesce_tables(tables: Iterable[pa.Table], min_bytes: int) -> Iterator[pa.Table]:
    """Concatenate consecutive tables to at least `min_bytes` each. The last may be smaller."""
    buffered, buffered_bytes = [], 0
    for table in tables:
        buffered.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_tables(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_tables(buffered)


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `unpack_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Invert `to_list_array` for numeric values. Null lists are treated as empty."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), sizes_to_offsets(sizes)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = values * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of `length` consecutive values by repeatedly doubling the window size."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        combined = hashes[:-step] * (GOLDEN_RATIO + np.uint64(2 * window_size))
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    return mix64(hashes)


def outside_spans_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the elements outside their sequence's `spans` (disjoint start/end pairs)."""
    flat_spans = pc.list_flatten(spans)
    base_offsets = np.repeat(
        offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    edges = np.column_stack(
        [base_offsets + flat_spans.field(name).to_numpy() for name in ("start", "end")]
    )
    run_lengths = np.diff(edges.ravel(), prepend=0, append=offsets[-1])
    return np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
