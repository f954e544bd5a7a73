"""Vectorized word splitting and hashing for a block of texts."""

import numpy as np
import pyarrow as pa

from cabstand.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    flatten,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

LINE_FEED = ord("\n")


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    values = sliding_uint64(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    remaining = (np.repeat(lengths, chunk_counts) - chunk_offsets).view(np.uint64)
    values <<= (8 - np.minimum(remaining, 8)) << 3
    return mix64(
        np.add.reduceat(
            mix64(values + remaining * GOLDEN_RATIO_64),
            lengths_to_offsets(chunk_counts)[:-1],
        )
    )


class Words:
    """Splits texts into words on ASCII whitespace (space, and tab through carriage return).

    `data` holds the concatenated texts, each followed by a line feed, and `offsets` marks where
    they start. `starts`, `lengths`, `hashes` and `owners` (the text index) have one entry per word.
    Text i contains the words in the slice `first[i]:first[i + 1]`.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = flatten(texts)
        self.data = np.insert(data, offsets[1:], LINE_FEED)
        self.offsets = offsets + np.arange(len(offsets))
        is_space = (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) < 5)
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.hashes = hash_spans(self.data, self.starts, self.lengths)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.owners = lengths_to_segment_ids(np.diff(self.first))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the shingle of up to `size` words starting at each word, and flag complete ones."""
        n_words = len(self.hashes)
        remaining = self.first[self.owners + 1] - np.arange(n_words)
        shingle_hashes = np.zeros(n_words, np.uint64)
        for step in range(size):
            shingle_hashes *= GOLDEN_RATIO_64
            shingle_hashes += np.roll(self.hashes, -step) * (remaining > step)
        return mix64(shingle_hashes), remaining >= size
