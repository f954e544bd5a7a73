"""Minimizer-based bucket keys (anchors) for grouping identical text windows.

Each window contains `num_kmers` overlapping substrings of equal length (k-mers), and its anchor is
their minimum hash. Identical windows have the same anchor, and adjacent windows usually do too, so
a run of windows can be shuffled as a single text span instead of one record per window.
"""

from typing import NamedTuple

import numpy as np

from cabstand.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

MAX_RUN_WINDOWS = 1_024
_TILE_WINDOWS = 1 << 15
_POSITION_BITS = 20


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share an anchor."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    # Whether the anchor's k-mer may occur more than once within the run, as in periodic text.
    recurring: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, num_kmers: int
) -> AnchorRuns:
    """Assign each window of each text to exactly one run. `starts` are positions in `data`."""
    words = sliding_uint64(data)
    total_windows = len(data) - length + 1
    tiles = [(np.zeros(1, np.int64), np.zeros(1, np.uint64), np.zeros(1, bool))]
    for start in range(0, total_windows, _TILE_WINDOWS):
        tiles.append(
            _find_tile_runs(
                words,
                start,
                min(_TILE_WINDOWS, total_windows - start),
                length,
                num_kmers,
            )
        )
    change_points, anchors, recurring = map(np.concatenate, zip(*tiles))

    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([change_points, offsets, ends]))
    starts = bounds[:-1][np.diff(bounds) > 0]
    window_counts = np.diff(bounds)[np.diff(bounds) > 0]
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    chunk_counts = np.where(
        starts < ends[text_ids], -(-window_counts // MAX_RUN_WINDOWS), 0
    )
    run_ids = lengths_to_segment_ids(chunk_counts)
    chunk_offsets = concat_ranges(0, chunk_counts) * MAX_RUN_WINDOWS
    sizes = np.minimum(window_counts[run_ids] - chunk_offsets, MAX_RUN_WINDOWS)
    anchor_idx = np.searchsorted(change_points, starts[run_ids], "right") - 1
    return AnchorRuns(
        text_ids[run_ids],
        starts[run_ids] + chunk_offsets,
        sizes,
        anchors[anchor_idx],
        recurring[anchor_idx],
    )


def _find_tile_runs(
    words: np.ndarray, start: int, num_windows: int, length: int, num_kmers: int
):
    """Return each run's start, its anchor, and whether the minimizer position changes within it."""
    kmer_size = length - num_kmers + 1
    gram_size = min(kmer_size, 8)
    # A k-mer's hash is the sum of its 8-gram hashes. Collisions only increase bucket size.
    gram_hashes = mix64(
        (words[start : start + num_windows + length - gram_size] << 8 * (8 - gram_size))
        + GOLDEN_RATIO_64
    )
    prefix_sums = np.cumulative_sum(gram_hashes, include_initial=True)
    hashes = (
        prefix_sums[kmer_size - gram_size + 1 :]
        - prefix_sums[: gram_size - kmer_size - 1]
    )
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < num_kmers:
        step = min(span, num_kmers - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    minimizer_starts = find_run_offsets(minimizers)[:-1]
    anchors = hashes[minimizers[minimizer_starts] & ((1 << _POSITION_BITS) - 1)]
    run_offsets = find_run_offsets(anchors)
    return (
        start + minimizer_starts[run_offsets[:-1]],
        anchors[run_offsets[:-1]],
        np.diff(run_offsets) > 1,
    )
