"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes. Suffixes that remain tied usually share
a much longer prefix, which makes repeated comparisons slow. Each tied group is therefore sorted
with a blind trie, which locates a suffix with a few bit tests and one full comparison.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cabstand.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

SHALLOW_DEPTH = 16
_COMPARISON_BATCH_SIZE = 2_048
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each bucket by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long. `bucket_offsets` index into `starts`. Return
    the suffix array and a mask of the entries that share all `depth` bytes with the previous one.
    """
    suffix_array = starts.copy()
    is_tied = np.zeros(len(starts), bool)
    group_starts, sizes = _multikey_quicksort(
        data, suffix_array, bucket_offsets, min(SHALLOW_DEPTH, depth // 8 * 8)
    )
    positions = concat_ranges(group_starts, sizes)
    ranks = _BlindTries(data, suffix_array[positions], sizes, depth).ranks()
    rank_order = np.argsort(ranks, kind="stable")
    suffix_array[positions] = suffix_array[positions[rank_order]]
    is_tied[positions[1:]] = np.diff(ranks[rank_order]) == 0
    return suffix_array, is_tied


def _multikey_quicksort(
    data: np.ndarray, suffix_array: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort in place using 8-byte keys. Return the start and size of each tied group."""
    words = sliding_uint64(data, ">")
    rng = np.random.default_rng(0)
    starts, sizes = _drop_singleton_groups(bucket_offsets[:-1], np.diff(bucket_offsets))
    for key_offset in range(0, depth, 8):
        suffixes = suffix_array[concat_ranges(starts, sizes)]
        keys = words[suffixes + key_offset].astype(np.uint64)
        equal_ranges = [(starts[:0], sizes[:0])]
        # Each pass three-way partitions every unsorted range around a random pivot. The equal parts
        # are done until the next key; the lower parts, then the upper ones, go to the next pass.
        while len(sizes):
            offsets = lengths_to_offsets(sizes)[:-1]
            pivots = np.repeat(
                keys[offsets + (rng.random(len(sizes)) * sizes).astype(int)], sizes
            )
            is_lower, is_upper = keys < pivots, keys > pivots
            n_lower, n_upper = (
                np.add.reduceat(mask, offsets, dtype=np.int64)
                for mask in (is_lower, is_upper)
            )
            pivot_ranges = starts + n_lower, sizes - n_lower - n_upper
            suffix_array[concat_ranges(*pivot_ranges)] = suffixes[
                np.flatnonzero(keys == pivots)
            ]
            equal_ranges.append(_drop_singleton_groups(*pivot_ranges))
            unsorted = np.concatenate(
                [np.flatnonzero(is_lower), np.flatnonzero(is_upper)]
            )
            suffixes = suffixes[unsorted]
            keys = keys[unsorted]
            starts = np.append(starts, starts + sizes - n_upper)
            sizes = np.append(n_lower, n_upper)
            non_empty = np.flatnonzero(sizes)
            starts = starts[non_empty]
            sizes = sizes[non_empty]
        starts, sizes = map(np.concatenate, zip(*equal_ranges))
    return starts, sizes


def _drop_singleton_groups(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    non_singletons = np.flatnonzero(sizes > 1)
    return starts[non_singletons], sizes[non_singletons]


class _BlindTries:
    """One binary Patricia trie per suffix group. Each node stores only its branching bit position.

    Suffix i may own leaf ~i and internal node i, whose children are stored in links 2i and 2i + 1.
    Root links follow the child links. A duplicate suffix shares the existing leaf in its trie.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self._data = data
        self._starts = starts
        self._depth = depth
        group_starts = lengths_to_offsets(sizes)[:-1]
        self._links = np.append(np.zeros(2 * len(starts), np.int64), ~group_starts)
        self._roots = 2 * len(starts) + np.arange(len(sizes))
        self._branch_bits = np.zeros(len(starts), np.int64)
        self._leaf_owners = np.arange(len(starts))
        self._insert(
            concat_ranges(group_starts + 1, sizes - 1),
            self._roots[lengths_to_segment_ids(sizes - 1)],
        )

    def _insert(self, pending: np.ndarray, links: np.ndarray) -> None:
        """Insert suffixes in bulk. On a link conflict, a random one wins and the rest retry."""
        permutation = np.random.default_rng(0).permutation(len(pending))
        pending = pending[permutation]
        links = links[permutation]
        claims = np.zeros_like(self._links)
        total_bits = 8 * self._depth
        while len(pending):
            leaves = ~self._links[
                self._descend(pending, links, np.full(len(pending), total_bits))
            ]
            bits = self._first_difference(pending, leaves)
            differs = bits < total_bits
            self._leaf_owners[pending[~differs]] = leaves[~differs]
            pending, bits = pending[differs], bits[differs]
            links = self._descend(pending, links[differs], bits)
            claims[links] = pending
            acquired = claims[links] == pending
            nodes = pending[acquired]
            side = self._bit(pending[acquired], bits[acquired])
            self._branch_bits[nodes] = bits[acquired]
            self._links[2 * nodes + side] = ~nodes
            self._links[2 * nodes + 1 - side] = self._links[links[acquired]]
            self._links[links[acquired]] = nodes
            pending = pending[~acquired]
            links = links[~acquired]

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._data[self._starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7)) & 1

    def _descend(
        self, suffixes: np.ndarray, links: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Follow each suffix's bits to a leaf, or to a node that branches at or past its limit."""
        links, active = links.copy(), np.arange(len(links))
        while len(active):
            nodes = self._links[links[active]]
            bits = self._branch_bits[nodes]
            advancing = np.flatnonzero((nodes >= 0) & (bits < limits[active]))
            active = active[advancing]
            links[active] = 2 * nodes[advancing] + self._bit(
                suffixes[active], bits[advancing]
            )
        return links

    def _first_difference(self, suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return each pair's first differing bit position, or `8 * depth` if they are equal."""
        prefixes = sliding_window_view(self._data, self._depth)
        left = self._starts[suffixes]
        right = self._starts[others]
        lcp_lengths = np.zeros(len(left), np.int64)
        for start in range(0, len(left), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            lcp_lengths[batch] = (
                prefixes[left[batch]] != prefixes[right[batch]]
            ).argmax(axis=1)
        diff_bits = self._data[left + lcp_lengths] ^ self._data[right + lcp_lengths]
        return np.where(
            diff_bits, 8 * lcp_lengths + _LEADING_ZEROS[diff_bits], 8 * self._depth
        )

    def ranks(self) -> np.ndarray:
        """Return the zero-based rank of each suffix's leaf in an in-order walk of all tries."""
        levels, links = [], self._roots
        while len(links := links[self._links[links] >= 0]):
            left = 2 * self._links[links]
            levels.append((links, left))
            links = np.append(left, left + 1)
        leaf_counts = np.ones_like(self._links)
        offsets = np.zeros_like(self._links)
        for links, left in reversed(levels):
            leaf_counts[links] = leaf_counts[left] + leaf_counts[left + 1]
        offsets[self._roots] = lengths_to_offsets(leaf_counts[self._roots])[:-1]
        for links, left in levels:
            offsets[left], offsets[left + 1] = (
                offsets[links],
                offsets[links] + leaf_counts[left],
            )
        ranks = np.zeros_like(self._starts)
        leaf_links = np.flatnonzero(self._links < 0)
        ranks[~self._links[leaf_links]] = offsets[leaf_links]
        return ranks[self._leaf_owners]
