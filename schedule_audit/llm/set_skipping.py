"""Exact Jaccard similarity join within a single task, using set-relation skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join",
2017:

* Index-level skipping. Each prefix token's posting list is split into blocks by set size, and each
  block is sorted by token position. Once an entry fails the position filter, so that the required
  overlap is unreachable, the rest of its block is skipped.
* Answer-level skipping. Once a set's overlaps are known, those of a highly similar set are computed
  incrementally from the few tokens that differ between the two, instead of from all its tokens.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from schedule_audit.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    segment_sums,
)

# A follower set reuses a leader's overlaps if their symmetric difference is at most this fraction
# of the follower's size.
_MAX_FOLLOWER_DIFFERENCE = 0.5


def min_required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap, and so the minimum size of a match, for each set size."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def join_sets(
    tokens: np.ndarray,
    offsets: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    threshold: Fraction,
    spanning: bool = False,
) -> np.ndarray:
    """Return a (left set, right set, overlap) row for each similar pair, excluding self-matches.

    A set may be on both sides; each pair is still returned once. With `spanning`, pairs already in
    the same connected component are omitted, so there are fewer rows than sets.
    """
    index = _InvertedIndex(tokens, offsets, threshold)
    is_pending = np.ones(len(is_left), bool)
    component = np.arange(len(is_left))
    pairs = [np.zeros((0, 3), np.int64)]

    def filter_unconnected(probe: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            is_right[candidates] & (component[candidates] != component[probe])
        ]

    def record_matches(
        probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> None:
        matches = np.flatnonzero(
            overlaps >= index.needed(probe, index.sizes[candidates])
        )
        if spanning and len(matches):
            matched_components, first_indices = np.unique(
                component[candidates[matches]], return_index=True
            )
            component[np.isin(component, matched_components)] = component[probe]
            matches = matches[first_indices]
        probes = np.full(len(matches), probe)
        pairs.append(np.column_stack([probes, candidates[matches], overlaps[matches]]))

    for leader in np.flatnonzero(is_left):
        if not is_pending[leader]:
            continue
        is_pending[leader] = False
        neighbours = index.candidates(leader, is_pending)
        leader_overlaps = np.full(len(is_pending), -1)
        leader_overlaps[neighbours] = index.overlaps(leader, neighbours)
        candidates = filter_unconnected(leader, neighbours)
        record_matches(leader, candidates, leader_overlaps[candidates])

        difference = (
            index.sizes[leader]
            + index.sizes[neighbours]
            - 2 * leader_overlaps[neighbours]
        )
        is_follower = is_left[neighbours] & (
            difference <= _MAX_FOLLOWER_DIFFERENCE * index.sizes[neighbours]
        )
        for follower in neighbours[is_follower]:
            is_pending[follower] = False
            candidates = filter_unconnected(
                follower, index.candidates(follower, is_pending)
            )
            if len(candidates):
                uncached = candidates[leader_overlaps[candidates] < 0]
                leader_overlaps[uncached] = index.overlaps(leader, uncached)
                record_matches(
                    follower,
                    candidates,
                    leader_overlaps[candidates]
                    + index.gains(leader, follower)[candidates],
                )
    return np.concatenate(pairs)


def _rank_tokens_by_frequency(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's rank by ascending frequency, and the frequency of each rank."""
    order = np.argsort(tokens)
    ranks = np.empty(len(tokens), np.int32)
    counts = np.diff(np.flatnonzero(run_start_mask(tokens[order])), append=len(tokens))
    ranks[order] = (
        np.argsort(np.argsort(counts, kind="stable")).astype(np.int32).repeat(counts)
    )
    return ranks, np.sort(counts)


class _InvertedIndex:
    """An inverted index over sets whose tokens are re-encoded by ascending frequency."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        self.bounds = offsets
        self.sizes = np.diff(offsets)
        self.threshold = threshold
        ranks, self.holder_counts = _rank_tokens_by_frequency(tokens)
        set_ids = parent_indices(self.sizes)
        self.tokens = np.sort(set_ids << 32 | ranks) & 0xFFFFFFFF
        self.holders = np.sort(self.tokens << 32 | set_ids) & 0xFFFFFFFF
        self.holder_bounds = sizes_to_offsets(self.holder_counts)
        self.marks = np.zeros(len(self.holder_counts), bool)

        self.smallest_partners = min_required_overlap(self.sizes, threshold)
        self.prefix_sizes = self.sizes - self.smallest_partners + 1
        prefix_indices = concat_ranges(offsets[:-1], self.prefix_sizes)
        positions = prefix_indices - offsets[set_ids[prefix_indices]]
        block_keys = (
            self.tokens[prefix_indices] << 32 | self.sizes[set_ids[prefix_indices]]
        )
        order = np.lexsort((positions, block_keys))
        is_block_start = run_start_mask(block_keys[order])
        self.blocks = block_keys[order][is_block_start]
        self.block_starts = np.flatnonzero(is_block_start)
        self.entries = (np.cumsum(is_block_start) - 1) << 32 | positions[order]
        self.entry_sets = set_ids[prefix_indices[order]]

    def needed(self, probe: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of each size needs to match `probe`."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(
            -(self.sizes[probe] + other_sizes) * numerator // (numerator + denominator)
        )

    def candidates(self, probe: int, allowed: np.ndarray) -> np.ndarray:
        """Return the `allowed` sets that pass the prefix, size and position filters."""
        size = self.sizes[probe]
        prefix = self._set(probe)[: self.prefix_sizes[probe]] << 32
        max_size = min(
            size * self.threshold.denominator // self.threshold.numerator, 0xFFFFFFFF
        )
        first_blocks = np.searchsorted(
            self.blocks, prefix | self.smallest_partners[probe]
        )
        block_counts = (
            np.searchsorted(self.blocks, prefix | max_size, "right") - first_blocks
        )
        block_ids = concat_ranges(first_blocks, block_counts)
        set_sizes = self.blocks[block_ids] & 0xFFFFFFFF
        min_overlaps = self.needed(probe, set_sizes)
        is_feasible = parent_indices(block_counts) <= size - min_overlaps
        block_ids = block_ids[is_feasible]
        max_positions = (set_sizes - min_overlaps)[is_feasible]
        starts = self.block_starts[block_ids]
        ends = np.searchsorted(self.entries, block_ids << 32 | max_positions, "right")
        is_candidate = np.zeros(len(allowed), bool)
        is_candidate[self.entry_sets[concat_ranges(starts, ends - starts)]] = True
        return np.flatnonzero(is_candidate & allowed)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Compute each candidate's overlap with `probe` by scanning all of its tokens."""
        candidate_tokens = self.tokens[
            concat_ranges(self.bounds[candidates], self.sizes[candidates])
        ]
        return segment_sums(
            self._holds(probe, candidate_tokens),
            sizes_to_offsets(self.sizes[candidates]),
        )

    def gains(self, leader: int, follower: int) -> np.ndarray:
        """Return each set's overlap with `follower` minus its overlap with `leader`."""
        gained = self._overlaps_with_rest(follower, leader)
        return gained - self._overlaps_with_rest(leader, follower)

    def _overlaps_with_rest(self, set_id: int, excluded_id: int) -> np.ndarray:
        diff_tokens = self._set(set_id)[~self._holds(excluded_id, self._set(set_id))]
        postings = self.holders[
            concat_ranges(
                self.holder_bounds[diff_tokens], self.holder_counts[diff_tokens]
            )
        ]
        return np.bincount(postings, minlength=len(self.sizes))

    def _holds(self, probe: int, tokens: np.ndarray) -> np.ndarray:
        self.marks[self._set(probe)] = True
        is_member = self.marks[tokens]
        self.marks[self._set(probe)] = False
        return is_member

    def _set(self, set_id: int) -> np.ndarray:
        return self.tokens[self.bounds[set_id] : self.bounds[set_id + 1]]
