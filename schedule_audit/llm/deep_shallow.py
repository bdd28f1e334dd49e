"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort sorts each bucket to a shallow depth. Suffixes still tied at that depth have long
common prefixes that quicksort would rescan repeatedly, so each tied group is sorted with a blind
trie instead. All ranges and tries are processed in lockstep using array operations.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from schedule_audit.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    parent_indices,
    concat_ranges,
)

SHALLOW_DEPTH = 32

_KEY_BYTES = 8
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of each bucket.

    `suffixes` are offsets into `data`, grouped by bucket, each with at least `depth` bytes
    remaining. Only those bytes are compared, so a suffix's LCP with its predecessor is capped at
    `depth`.
    """
    shallow_limit = min(shallow_depth, depth) // _KEY_BYTES * _KEY_BYTES
    suffix_array = suffixes.astype(np.int64)
    starts, sizes = _multikey_quicksort(data, suffix_array, bucket_sizes, shallow_limit)
    tied = concat_ranges(starts, sizes)
    suffix_array[tied] = suffix_array[tied][
        _BlindTries(data, suffix_array[tied], sizes, depth).order()
    ]

    lcp = np.zeros(len(suffix_array), np.int64)
    lcp[1:] = _common_prefix_bits(data, suffix_array[:-1], suffix_array[1:], depth) // 8
    lcp[sizes_to_offsets(bucket_sizes)[:-1]] = 0
    return suffix_array, lcp


def _multikey_quicksort(
    data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort `suffixes` in place on `max_depth` bytes and return the starts and sizes of tied ranges.

    Each range is partitioned three ways around a pivot, using the eight bytes at the range's current
    depth as the key. Only the partition equal to the pivot advances to the next key.
    """
    keys = sliding_uint64(data, ">").astype(np.uint64)
    starts, depths = sizes_to_offsets(sizes)[:-1], np.zeros(len(sizes), np.int64)
    tied_ranges = []
    while True:
        is_tied = (sizes > 1) & (depths == max_depth)
        is_active = (sizes > 1) & (depths < max_depth)
        tied_ranges.append(np.stack([starts[is_tied], sizes[is_tied]]))
        starts, sizes, depths = starts[is_active], sizes[is_active], depths[is_active]
        if not len(sizes):
            return tuple(np.concatenate(tied_ranges, axis=1))
        indices = concat_ranges(starts, sizes)
        active_suffixes = suffixes[indices]
        key = keys[active_suffixes + np.repeat(depths, sizes)]
        low, middle, high = (
            keys[suffixes[starts + sizes * i // 6] + depths] for i in (1, 3, 5)
        )
        pivot = np.repeat(
            np.clip(middle, np.minimum(low, high), np.maximum(low, high)), sizes
        )
        partition_ids = 3 * parent_indices(sizes) + (key >= pivot) + (key > pivot)
        suffixes[indices] = np.sort(partition_ids << 32 | active_suffixes) & 0xFFFFFFFF
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes, depths = (
            partition_sizes.ravel(),
            (depths[:, None] + (0, _KEY_BYTES, 0)).ravel(),
        )


def _common_prefix_bits(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length in bits of each suffix pair, comparing `depth` bytes."""
    windows = sliding_window_view(data, depth)
    first_mismatch = (windows[left] != windows[right]).argmax(axis=1)
    diff_bits = data[left + first_mismatch] ^ data[right + first_mismatch]
    return np.where(
        diff_bits, 8 * first_mismatch + _LEADING_ZEROS[diff_bits], 8 * depth
    )


class _BlindTries:
    """One binary blind trie per group of suffixes. Nodes store only their branching bit position.

    Inserting suffix `i` creates leaf `~i` and node `i`, whose children are `links[2 * i]` and
    `links[2 * i + 1]`. A group's first suffix creates no node; its first link points to the root.
    """

    def __init__(
        self, data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self.data = data
        self.suffixes = suffixes
        self.depth = depth
        self.firsts = sizes_to_offsets(sizes)[:-1]
        self.roots = np.repeat(2 * self.firsts, sizes)
        self.leaf = np.arange(len(suffixes))
        self.links = np.repeat(~self.leaf, 2)
        self.branch_bit = np.zeros(len(suffixes), np.int64)

        index_in_group = self.leaf - self.roots // 2
        pending = np.flatnonzero(index_in_group)
        max_index = 1
        while len(pending):
            # Double each trie per round so that inserts in a batch rarely conflict on a link.
            in_batch = index_in_group[pending] <= max_index
            pending = np.concatenate(
                [self._insert(pending[in_batch]), pending[~in_batch]]
            )
            max_index = min(2 * max_index, len(suffixes))

    def order(self) -> np.ndarray:
        """Return the suffix indices in left-to-right leaf order, grouped by trie."""
        frontier = self.links[2 * self.firsts]
        while (is_node := frontier >= 0).any():
            nodes = frontier[is_node]
            positions = np.flatnonzero(is_node)
            positions += np.arange(len(nodes))
            frontier = np.repeat(frontier, 1 + is_node)
            frontier[positions[:, None] + (0, 1)] = self.links.reshape(-1, 2)[nodes]
        rank = np.zeros(len(self.leaf), np.int64)
        rank[~frontier] = np.arange(len(frontier))
        return np.argsort(rank[self.leaf], kind="stable")

    def _insert(self, batch: np.ndarray) -> np.ndarray:
        """Insert a batch of suffixes and return those to retry because of a link conflict."""
        # A blind search ends at a leaf with the longest common prefix, so one comparison suffices.
        closest = ~self.links[self._descend(batch, np.full(len(batch), 8 * self.depth))]
        lcp_bits = _common_prefix_bits(
            self.data, self.suffixes[batch], self.suffixes[closest], self.depth
        )
        is_duplicate = lcp_bits == 8 * self.depth
        self.leaf[batch[is_duplicate]] = closest[is_duplicate]
        batch = batch[~is_duplicate]
        lcp_bits = lcp_bits[~is_duplicate]

        links, inserted = np.unique(self._descend(batch, lcp_bits), return_index=True)
        nodes = batch[inserted]
        self.branch_bit[nodes] = lcp_bits[inserted]
        side = self._bit(nodes, lcp_bits[inserted])
        self.links[2 * nodes + 1 - side] = self.links[links]
        self.links[links] = nodes
        return np.delete(batch, inserted)

    def _descend(self, batch: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return each suffix's link to the first leaf or node at or past its bit limit."""
        links = self.roots[batch]
        active = np.arange(len(batch))
        while len(active):
            nodes = self.links[links[active]]
            can_descend = (nodes >= 0) & (self.branch_bit[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links[active] = 2 * nodes + self._bit(batch[active], self.branch_bit[nodes])
        return links

    def _bit(self, indices: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        return (
            self.data[self.suffixes[indices] + (bit_offsets >> 3)]
            >> (7 - (bit_offsets & 7))
            & 1
        )
