"""Line-level feature extraction over blocks of texts, for the line-labelling models."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from cabstand.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from cabstand.llm.runtime import map_blocks, to_utf8_bytes
from cabstand.llm.words import LINE_FEED, Words, hash_spans

REPEAT_WINDOW = 5
FEATURES = (
    "size",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "punctuation",
    "capitalised_words",
    "letterless_words",
    "stuttered_words",
    "repeated_words",
    "repeated_line",
    "ends_sentence",
)
# A non-ASCII character counts as one letter, via its lead byte. Unlisted bytes are punctuation.
_BYTE_KINDS = {
    "letters": bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]),
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>",
    "exclamations": b"!?",
    "spaces": b" \t\n\x0b\x0c\r",
    "continuations": bytes(range(0x80, 0xC0)),
}
_KIND_NAMES = [*_BYTE_KINDS, "punctuation"]
_KIND_BY_BYTE = np.full(256, len(_BYTE_KINDS), np.uint8)
for _kind, _members in enumerate(_BYTE_KINDS.values()):
    _KIND_BY_BYTE[list(_members)] = _kind


def line_size(word_count: np.ndarray | int) -> np.ndarray:
    """Compute the log-scaled `size` feature, which is about 1 for a 50-word paragraph."""
    return np.log1p(word_count) / 4


def _in_repeated_window(words: Words) -> np.ndarray:
    hashes, is_complete = words.shingles(REPEAT_WINDOW)
    keys = hashes + words.owners.view(np.uint64)
    starts = np.flatnonzero(
        is_complete & pd.Series(keys).duplicated(keep=False).to_numpy()
    )
    is_repeated = np.zeros(len(keys), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated


class Lines:
    """Statistics for non-blank lines. Text i spans lines `first[i]` to `first[i + 1]` (exclusive).

    `counts` holds per-line arrays: the number of `words` and non-whitespace `characters`, byte and
    word counts by category, and the `repeated_line` (within its text) and `ends_sentence` flags.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        line_offsets = np.append(0, np.flatnonzero(words.data == LINE_FEED) + 1)
        first_word = np.searchsorted(words.starts, line_offsets)
        nonblank_lines = np.flatnonzero(np.diff(first_word))
        starts = line_offsets[nonblank_lines]
        lengths = np.diff(line_offsets)[nonblank_lines] - 1
        word_offsets = np.append(first_word[nonblank_lines], len(words.starts))
        self.first = np.searchsorted(starts, words.offsets)

        byte_kinds = _KIND_BY_BYTE[words.data]
        num_kinds = len(_KIND_NAMES)
        bins = (
            np.repeat(
                np.arange(len(line_offsets) - 1) * num_kinds, np.diff(line_offsets)
            )
            + byte_kinds
        )
        kind_counts = np.bincount(
            bins, minlength=(len(line_offsets) - 1) * num_kinds
        ).reshape(-1, num_kinds)
        self.counts = dict(zip(_KIND_NAMES, kind_counts[nonblank_lines].T))

        first_byte_kinds = byte_kinds[words.starts]
        repeats_previous = np.zeros(len(first_byte_kinds), bool)
        repeats_previous[1:] = (np.diff(words.hashes) == 0) & (
            np.diff(words.owners) == 0
        )
        word_flags = {
            "capitalised_words": first_byte_kinds == _KIND_NAMES.index("capitals"),
            "letterless_words": first_byte_kinds > _KIND_NAMES.index("capitals"),
            "stuttered_words": repeats_previous,
            "repeated_words": _in_repeated_window(words),
        }
        for name, flags in word_flags.items():
            self.counts[name] = segment_sums(flags, word_offsets)

        text_ids = lengths_to_segment_ids(np.diff(self.first)).view(np.uint64)
        line_keys = hash_spans(words.data, starts, lengths) + text_ids
        last_bytes = words.data[
            (words.starts + words.lengths - 1)[word_offsets[1:] - 1]
        ]
        self.counts |= {
            "words": np.diff(word_offsets),
            "characters": lengths
            + 1
            - self.counts["spaces"]
            - self.counts["continuations"],
            "repeated_line": pd.Series(line_keys).duplicated().to_numpy(),
            "ends_sentence": np.isin(last_bytes, list(b".?!")),
        }

    def totals(self, name: str) -> np.ndarray:
        """Sum `counts[name]` for each text."""
        return segment_sums(self.counts[name], self.first)

    def weighted_mean(self, values: np.ndarray) -> np.ndarray:
        """Return each text's length-weighted mean of per-line values, or 0 if it has no lines."""
        weighted = values * self.counts["characters"]
        sums = np.bincount(
            lengths_to_segment_ids(np.diff(self.first)), weighted, len(self.first) - 1
        )
        return np.clip(sums / np.maximum(self.totals("characters"), 1), 0, 1)

    def features(self) -> np.ndarray:
        """Return a row of `FEATURES` per line. Ratios are smoothed, as short lines are noisy."""
        counts = self.counts
        num_words = counts["words"]
        num_chars = counts["characters"]
        columns = counts | {
            "size": line_size(num_words),
            "word_length": np.log(num_chars / num_words),
        }
        columns |= {name: counts[name] / (num_chars + 8) for name in _KIND_NAMES}
        columns |= {
            name: counts[name] / (num_words + 2)
            for name in counts
            if name.endswith("_words")
        }
        return np.column_stack([columns[name] for name in FEATURES])


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features (zero at text boundaries) and a bias term."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    has_lines = np.diff(offsets) > 0
    prev_features[offsets[:-1][has_lines]] = 0
    next_features[offsets[1:][has_lines] - 1] = 0
    return np.column_stack(
        [features, prev_features, next_features, np.ones(len(features))]
    )


def extract_training_features(text: Column | str, max_lines: int) -> Column:
    """Serialise the features of up to `max_lines` middle lines per text, for `parse_features`."""

    def extract_line_features(texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        line_counts = np.diff(lines.first)
        sample_sizes = np.minimum(line_counts, max_lines)
        rows = lines.features()[
            concat_ranges(
                lines.first[:-1] + (line_counts - sample_sizes) // 2, sample_sizes
            )
        ]
        return binary_array(
            rows.ravel(), lengths_to_offsets(sample_sizes) * len(FEATURES)
        )

    return map_blocks(extract_line_features, "binary", to_utf8_bytes(text))


def parse_features(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Parse collected `extract_training_features` output into feature rows and per-text offsets."""
    line_counts = np.array(
        [len(buffer) // (8 * len(FEATURES)) for buffer in buffers], np.int64
    )
    return np.frombuffer(b"".join(buffers)).reshape(
        -1, len(FEATURES)
    ), lengths_to_offsets(line_counts)
