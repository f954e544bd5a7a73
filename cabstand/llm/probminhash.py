"""ProbMinHash sketches of weighted shingles, and the exact similarity that they estimate.

Each shingle generates arrivals from a Poisson process whose rate is its weight. Each arrival is
assigned to a random register, which keeps the shingle with the earliest arrival. Two texts match in
a register with a probability equal to their probability Jaccard similarity (Ertl, "ProbMinHash",
2020). Sampling stops for a shingle once its arrival time exceeds the maximum across registers, so
most shingles of a long text are sampled only once.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cabstand.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from cabstand.llm.runtime import BLOCK_ROWS
from cabstand.llm.words import Words

# The text's index within its block and the shingle hash are packed into one 64-bit sort key.
_SHINGLE_BITS = 64 - (BLOCK_ROWS - 1).bit_length()
# Times are integer ticks, so a text's cumulative sums don't depend on earlier texts in its block.
_TICKS = 2.0**36
_MAX_ARRIVAL_TIME = np.iinfo(np.int64).max

# One text's distinct shingle hashes in ascending order, and their weights.
WeightedSet = tuple[np.ndarray, np.ndarray]


class Shingles(NamedTuple):
    """Each text's distinct shingle `hashes` in ascending order, with their counts as `weights`."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> WeightedSet:
        """Return the hashes and weights of one text."""
        text_slice = slice(self.offsets[text_index], self.offsets[text_index + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def compute_weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Compute the weighted shingles of a block of texts.

    A text with fewer than `shingle_size` words, including an empty text, yields a single shingle.
    """
    words = Words(texts)
    hashes, is_shingle = words.shingles(shingle_size)
    is_empty = np.diff(words.first) == 0
    is_shingle[words.first[:-1][~is_empty]] = True
    text_indices = np.append(words.owners[is_shingle], np.flatnonzero(is_empty)).view(
        np.uint64
    )
    keys = text_indices << _SHINGLE_BITS
    keys[: is_shingle.sum()] |= hashes[is_shingle] >> (64 - _SHINGLE_BITS)
    keys.sort()
    bounds = find_run_offsets(keys)
    distinct_keys = keys[bounds[:-1]]
    sizes = np.bincount(
        (distinct_keys >> _SHINGLE_BITS).view(np.int64), minlength=len(texts)
    )
    return Shingles(
        distinct_keys & ((1 << _SHINGLE_BITS) - 1),
        np.diff(bounds),
        lengths_to_offsets(sizes),
    )


def compute_sketches(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return a one-byte fingerprint of the earliest-arriving shingle for each text and register."""
    hashes, weights, offsets = shingles
    text_indices = lengths_to_segment_ids(np.diff(offsets))
    # Each pass samples about two arrivals per register, split across a text's shingles by weight.
    draws_per_pass = -(
        -2 * num_registers * weights // segment_sums(weights, offsets)[text_indices]
    )
    seeds = mix64(hashes)
    last_times = np.zeros(len(hashes), np.int64)
    active = np.arange(len(hashes))
    min_arrivals = np.full((len(offsets) - 1, num_registers), _MAX_ARRIVAL_TIME)
    passes = 0
    while len(active):
        draws = draws_per_pass[active]
        shingle_indices = np.repeat(active, draws)
        bounds = lengths_to_offsets(draws)
        draw_seeds = seeds[shingle_indices]
        random_bits = mix64(
            draw_seeds
            + concat_ranges(passes * draws + 1, draws).view(np.uint64) * GOLDEN_RATIO_64
        )
        register_indices = (random_bits & 0xFFFFFFFF) * num_registers >> 32
        interarrival_times = (
            np.log(((random_bits >> 32) + 0.5) / 2.0**32) * -_TICKS
        ).astype(np.int64)
        elapsed = lengths_to_offsets(interarrival_times)
        unit_times = elapsed[1:] + np.repeat(
            last_times[active] - elapsed[bounds[:-1]], draws
        )
        fingerprints = (mix64(draw_seeds ^ register_indices) >> 56).view(np.int64)
        arrivals = (unit_times / weights[shingle_indices]).astype(
            np.int64
        ) << 8 | fingerprints
        flat_indices = text_indices[
            shingle_indices
        ] * num_registers + register_indices.view(np.int64)
        np.minimum.at(min_arrivals.ravel(), flat_indices, arrivals)
        last_draws = bounds[1:] - 1
        last_times[active] = unit_times[last_draws]
        active = active[
            arrivals[last_draws] < min_arrivals.max(axis=1)[text_indices[active]]
        ]
        passes += 1
    return min_arrivals.astype(np.uint8)


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the exact probability Jaccard similarity of two weighted sets.

    This is the sum, over shared shingles i, of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
    If no shingle repeats, it equals the standard Jaccard similarity.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    positions = right_hashes.searchsorted(left_hashes)
    is_shared = right_hashes.take(positions, mode="clip") == left_hashes
    x = left_weights[is_shared]
    y = right_weights[positions[is_shared]]
    # When sorted by x / y, the maximum comes from y for shingles before i and from x for the rest.
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_sums = left_weights.sum() - x.cumsum()
    y_sums = right_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_sums / x + y_sums / y)).sum())


def similarity_upper_bounds(
    query: WeightedSet, candidates: Sequence[WeightedSet]
) -> np.ndarray:
    """Return an upper bound on the similarity between `query` and each candidate.

    The bound is ab / (a + b - ab), where a and b are the fractions of each text's weight in shared
    shingles. It is exact if no shingle repeats.
    """
    (hashes, weights), offsets = query, lengths_to_offsets(
        np.array([len(candidate[0]) for candidate in candidates])
    )
    candidate_hashes, candidate_weights = map(np.concatenate, zip(*candidates))
    positions = np.minimum(hashes.searchsorted(candidate_hashes), len(hashes) - 1)
    is_shared = hashes[positions] == candidate_hashes
    a = segment_sums(weights[positions] * is_shared, offsets) / weights.sum()
    b = segment_sums(candidate_weights * is_shared, offsets) / segment_sums(
        candidate_weights, offsets
    )
    return np.divide(a * b, a + b - a * b, out=np.zeros(len(candidates)), where=a > 0)


def find_first_similar(
    query: WeightedSet, candidates: Sequence[WeightedSet], threshold: float
) -> int | None:
    """Return the index of the first candidate whose exact similarity meets `threshold`, or None."""
    # Allow for floating-point error so that a pair exactly at the threshold matches.
    cutoff = threshold - 1e-9
    indices = (
        np.flatnonzero(similarity_upper_bounds(query, candidates) >= cutoff)
        if candidates[1:]
        else [0]
    )
    return next(
        (i for i in indices if probability_jaccard(query, candidates[i]) >= cutoff),
        None,
    )
