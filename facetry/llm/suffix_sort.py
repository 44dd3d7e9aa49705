"""Vectorized deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 40, 2004).

Multikey quicksort orders suffixes by their first few bytes. Groups that remain tied share long
prefixes and are sorted with blind tries, which inspect only the bits where their members differ.
Each step processes all groups at once, so the per-suffix work runs in NumPy.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from facetry.llm.arrays import sizes_to_offsets, batch_slices, find_runs

SHALLOW_BYTES = 24

_WORD_BYTES = 8
_TRIE_BATCH_SIZE = 1 << 15


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the inverse suffix array of the suffixes at ``starts``, comparing ``depth`` bytes.

    Suffixes must be grouped into contiguous buckets, each of which is sorted within its own index
    range. Suffixes in a bucket share a rank if their first ``depth`` bytes are equal. Every suffix
    must be at least ``depth`` bytes long.
    """
    shallow_depth = min(SHALLOW_BYTES, depth - depth % _WORD_BYTES)
    ranks = _multikey_quicksort(data, starts, bucket_sizes, shallow_depth)
    tied_indices = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if shallow_depth == depth or not len(tied_indices):
        return ranks
    tied_indices = tied_indices[np.argsort(ranks[tied_indices])]
    _, group_sizes = find_runs(ranks[tied_indices])
    bounds = sizes_to_offsets(group_sizes)
    tails = sliding_window_view(data, depth - shallow_depth)
    for batch in batch_slices(group_sizes, _TRIE_BATCH_SIZE):
        indices = tied_indices[bounds[batch.start] : bounds[batch.stop]]
        ranks[indices] += _BlindTries(
            tails[starts[indices] + shallow_depth], group_sizes[batch]
        ).ranks()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, limit: int
) -> np.ndarray:
    """Rank suffixes by their first ``limit`` bytes.

    Only suffixes equal to the pivot advance to the next eight bytes.
    """
    words = np.ndarray(max(0, len(data) - _WORD_BYTES + 1), ">u8", data, strides=1)
    rng = np.random.default_rng(0)
    ranks, indices = np.empty(len(starts), np.int64), np.arange(len(starts))
    base_ranks = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    while True:
        is_unsorted = (sizes > 1) & (depths < limit)
        is_active = np.repeat(is_unsorted, sizes)
        ranks[indices[~is_active]] = np.repeat(
            base_ranks[~is_unsorted], sizes[~is_unsorted]
        )
        indices = indices[is_active]
        base_ranks = base_ranks[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        if not len(indices):
            return ranks
        group_starts = sizes_to_offsets(sizes)[:-1]
        keys = words[starts[indices] + np.repeat(depths, sizes)].astype(np.uint64)
        pivot = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
        partition_masks = keys < pivot, keys == pivot, keys > pivot
        num_less, num_equal = (
            np.add.reduceat(mask, group_starts, dtype=np.int64)
            for mask in partition_masks[:2]
        )
        indices = np.concatenate([indices.compress(mask) for mask in partition_masks])
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + num_less, base_ranks + num_less + num_equal]
        )
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])
        depths = np.concatenate([depths, depths + _WORD_BYTES, depths])


class _BlindTries:
    """One binary blind trie for each group of consecutive rows of a byte matrix.

    Inserting row r creates node r, which tests one bit and stores its children in slots 2r and
    2r + 1. A slot holds a node index, or ``~r`` for the leaf of row r. Root slots are stored last.
    """

    def __init__(self, rows: np.ndarray, group_sizes: np.ndarray):
        num_rows = len(rows)
        group_starts = sizes_to_offsets(group_sizes)[:-1]
        self._rows = rows
        self._roots = 2 * num_rows + np.arange(len(group_sizes))
        self._root_of = np.repeat(self._roots, group_sizes)
        self._slots = np.concatenate([np.zeros(2 * num_rows, np.int64), ~group_starts])
        self._tested_bit = np.zeros(num_rows, np.int64)
        self._leaf_of = np.arange(num_rows)
        pending_rows = np.delete(np.arange(num_rows), group_starts)
        while len(pending_rows):
            pending_rows = self._insert(pending_rows)

    def _bit(self, rows: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return self._rows[rows, bit_positions >> 3] >> (7 - (bit_positions & 7)) & 1

    def _descend(self, rows: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the first slot on each row's path with a leaf or a node at or past its stop bit."""
        slots = self._root_of[rows]
        active = np.arange(len(rows))
        while len(active):
            nodes = self._slots[slots[active]]
            should_descend = (nodes >= 0) & (
                self._tested_bit[nodes] < stop_bits[active]
            )
            active = active[should_descend]
            nodes = nodes[should_descend]
            slots[active] = 2 * nodes + self._bit(rows[active], self._tested_bit[nodes])
        return slots

    def _insert(self, rows: np.ndarray) -> np.ndarray:
        """Insert one row per target slot and return the conflicting rows to retry in the next pass."""
        leaves = ~self._slots[
            self._descend(rows, np.full(len(rows), 8 * self._rows.shape[1]))
        ]
        mismatch_pos = (self._rows[rows] != self._rows[leaves]).argmax(axis=1)
        diff_bits = self._rows[rows, mismatch_pos] ^ self._rows[leaves, mismatch_pos]
        is_new = diff_bits != 0
        self._leaf_of[rows[~is_new]] = leaves[~is_new]
        branch_bits = 8 * mismatch_pos + np.unpackbits(
            diff_bits[:, None], axis=1
        ).argmax(axis=1)
        rows = rows[is_new]
        branch_bits = branch_bits[is_new]

        slots, insert_indices = np.unique(
            self._descend(rows, branch_bits), return_index=True
        )
        nodes = rows[insert_indices]
        branch_bits = branch_bits[insert_indices]
        child_index = self._bit(nodes, branch_bits)
        self._tested_bit[nodes] = branch_bits
        self._slots[2 * nodes + child_index] = ~nodes
        self._slots[2 * nodes + 1 - child_index] = self._slots[slots]
        self._slots[slots] = nodes
        return np.delete(rows, insert_indices)

    def ranks(self) -> np.ndarray:
        """Return each row's rank within its trie: the number of leaves to the left of its leaf."""
        levels, slots = [], self._roots
        while len(slots):
            internal = slots[self._slots[slots] >= 0]
            left = 2 * self._slots[internal]
            levels.append((internal, left))
            slots = np.concatenate([left, left + 1])
        leaf_counts = np.ones_like(self._slots)
        base_ranks = np.zeros_like(self._slots)
        for internal, left in reversed(levels):
            leaf_counts[internal] = leaf_counts[left] + leaf_counts[left + 1]
        for internal, left in levels:
            base_ranks[left], base_ranks[left + 1] = (
                base_ranks[internal],
                base_ranks[internal] + leaf_counts[left],
            )
        ranks = np.zeros(len(self._rows), np.int64)
        ranks[~self._slots[self._slots < 0]] = base_ranks[self._slots < 0]
        return ranks[self._leaf_of]
