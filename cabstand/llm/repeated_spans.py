"""Exact substring deduplication: remove all repeated passages using a distributed suffix array.

A window is a suffix of a text, truncated to the minimum match length. Windows are bucketed by
anchor so that equal windows are colocated, and each bucket gets its own suffix array.

1. Count the anchors only. A run of windows that is alone in its bucket contains no duplicates, so
   its text, which is most of a corpus, never needs to be sorted.
2. Shuffle the remaining runs as text segments, deduplicating and counting identical segments.
3. Re-bucket oversized buckets by longer anchors, up to the whole window. This skew occurs when a
   passage appears in many different contexts.
4. Apply deep-shallow sorting to make equal windows adjacent.

Only *unique* windows are joined back to the documents. Each has a single position, which avoids
fanning out to the millions of occurrences of a frequent passage. The result is exact: hashes are
only used for bucketing, and window equality is confirmed by comparing bytes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.anchors import find_anchor_runs
from cabstand.llm.arrays import (
    flatten,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from cabstand.llm.hot_keys import lookup_join
from cabstand.llm.runtime import (
    Batches,
    iter_block_slices,
    iter_blocks,
    map_batches,
    checkpoint_rows,
    to_utf8_bytes,
    align_batches_to_groups,
)
from cabstand.llm.suffix_sort import sort_suffixes
from cabstand.operators.frames import union_all

MIN_LENGTH = 200
MAX_BUCKET_WINDOWS = 1 << 17
_SORT_BATCH_SIZE = 1 << 16
# Rows are keyed by id and a hash of id and text. Rows with the same key have no unique windows.
_ROW_KEY = ["doc_id", "row_hash"]
_POSITION_SCHEMA = "doc_id long, row_hash long, start long"


def remove_repeated_spans(
    docs_df: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Return one row per input row with `document` (a struct of the input columns), `n_bytes`, the
    maximal removed `spans` (`start` and exclusive `end` as UTF-8 byte offsets) and the `kept` bytes.

    All occurrences are removed, including overlapping ones within a text and the entire text of
    sufficiently long duplicate rows. Matches never cross document boundaries. Null text is treated
    as empty, and ids may be null.
    """
    keyed_df = docs_df.select(
        F.struct("*").alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        F.xxhash64(F.isnull("doc_id"), "doc_id", "text").alias("row_hash"),
    )
    text = to_utf8_bytes("document.text")
    texts_df = keyed_df.select(*_ROW_KEY, text.alias("text"))
    singletons_df = checkpoint_rows(
        _group_spans_by_row(_find_singleton_windows(texts_df, min_length))
    )
    candidate_spans = F.inline(
        _extract_spans(
            F.col("text"), _repeated_window_spans(F.length("text"), min_length)
        )
    )
    copies = F.lit(1).cast("long").alias("copies")
    candidates_df = texts_df.join(singletons_df, _ROW_KEY, "left").select(
        *_ROW_KEY, copies, candidate_spans
    )
    unique_df = _group_spans_by_row(
        singletons_df.select(*_ROW_KEY, F.inline("unique")).union(
            _find_unique_runs(candidates_df, min_length)
        )
    )

    spans = _merge_spans(_repeated_window_spans(F.length(text), min_length)).alias(
        "spans"
    )
    spans_df = keyed_df.join(checkpoint_rows(unique_df), _ROW_KEY, "left").select(
        "document", spans
    )
    n_bytes = F.length(text).cast("long").alias("n_bytes")
    return spans_df.select(
        "document", n_bytes, "spans", _remove_spans(text, "spans").alias("kept")
    )


def strip_repeated_text(docs_df: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove repeated passages from `text` and update `n_chars` if present, keeping all columns.

    Spans are expanded to UTF-8 character boundaries. Documents that lose all their text are
    dropped, and documents with no repeated spans are returned unchanged.
    """

    def find_char_boundary(text: Column, position: Column, direction: int) -> Column:
        *candidates, fallback = (position + direction * step for step in range(4))
        continuation_flags = [
            F.substring(text, pos + 1, 1).between(b"\x80", b"\xbf")
            for pos in candidates
        ]
        return F.coalesce(
            *(F.when(~flag, pos) for flag, pos in zip(continuation_flags, candidates)),
            fallback,
        )

    def expand_span(text: Column, span: Column) -> Column:
        return _span(
            find_char_boundary(text, span["start"], -1),
            find_char_boundary(text, span["end"], 1),
        )

    text_bytes = to_utf8_bytes("document.text")
    has_repeats = F.size("spans") > 0
    stripped_df = remove_repeated_spans(docs_df, min_length).withColumn(
        "left",
        _remove_spans(text_bytes, _map_spans(text_bytes, "spans", expand_span)).cast(
            "string"
        ),
    )
    updates = {"text": F.col("left"), "n_chars": F.length("left")}
    columns = {name: F.col("document")[name] for name in docs_df.columns}
    for name in updates.keys() & columns.keys():
        value = updates[name].cast(docs_df.schema[name].dataType)
        columns[name] = F.when(has_repeats, value).otherwise(columns[name])
    is_fully_removed = has_repeats & (
        F.get("spans", 0) == _span(F.lit(0), F.col("n_bytes"))
    )
    return stripped_df.filter(~is_fully_removed).select(
        *(value.alias(name) for name, value in columns.items())
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _gaps(spans: Column | str, end: Column) -> Column:
    """Return the intervals between 0 and `end` that the sorted spans do not cover."""
    zero = F.lit(0)
    gaps = F.zip_with(
        F.concat(F.array(_span(zero, zero)), spans),
        spans,
        lambda prev_span, next_span: _span(
            prev_span["end"], F.coalesce(next_span["start"], end)
        ),
    )
    return F.filter(gaps, lambda gap: gap["end"] > gap["start"])


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping sorted spans by taking their complement twice."""
    upper_bound = F.lit(1 << 62)
    return _gaps(_gaps(spans, upper_bound), upper_bound)


def _group_spans_by_row(windows: DataFrame) -> DataFrame:
    grouped_df = windows.groupBy(_ROW_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("unique")
    )
    return grouped_df.withColumn("unique", _merge_spans(F.sort_array("unique")))


def _repeated_window_spans(n_bytes: Column, length: int) -> Column:
    """Return the byte span covered by each run of windows not listed in `unique`."""
    runs = _gaps(F.coalesce("unique", F.array()), n_bytes - length + 1)
    return F.transform(runs, lambda run: _span(run["start"], run["end"] + length - 1))


def _map_spans(
    text: Column, spans: Column | str, value: Callable[..., Column]
) -> Column:
    """Evaluate `value(text, span)` for each span.

    The text is bound to a lambda variable so that it is copied once rather than once per span.
    """
    return F.transform(
        F.array(text),
        lambda bound_text: F.transform(spans, lambda span: value(bound_text, span)),
    )[0]


def _extract_spans(text: Column, spans: Column) -> Column:
    def extract_span(text: Column, span: Column) -> Column:
        span_text = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return F.struct(span["start"].alias("start"), span_text.alias("text"))

    return _map_spans(text, spans, extract_span)


def _remove_spans(text: Column, spans: Column | str) -> Column:
    """Return the bytes outside the spans.

    Casting the parts to strings lets them be joined in one step, and is safe for arbitrary bytes.
    """
    parts = _extract_spans(text, _gaps(spans, F.length(text)))["text"]
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _initial_anchor_choices(length: int) -> int:
    return max(1, 2 * length // 3)


def _find_singleton_windows(texts_df: DataFrame, length: int) -> DataFrame:
    def extract_anchor_runs(batches: Batches) -> Batches:
        for block in iter_blocks(batches, "text"):
            data, offsets = flatten(block["text"])
            runs = find_anchor_runs(
                data, offsets, length, _initial_anchor_choices(length)
            )
            yield pa.record_batch(
                {name: block[name].take(runs.owners) for name in _ROW_KEY}
                | {
                    "start": runs.starts - offsets[runs.owners],
                    "windows": runs.windows,
                    "anchor": runs.anchors.view(np.int64),
                    "occurrences": 1 + runs.recurring,
                }
            )

    schema = f"{_POSITION_SCHEMA}, windows long, anchor long, occurrences long"
    runs_df = map_batches(texts_df, extract_anchor_runs, schema)
    position_aggs = [
        F.min(name).alias(name) for name in (*_ROW_KEY, "start", "windows")
    ]
    buckets_df = runs_df.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"), *position_aggs
    )
    return buckets_df.filter("occurrences = 1").selectExpr(
        *_ROW_KEY, "start", "start + windows AS end"
    )


def _build_distinct_segments(
    candidates_df: DataFrame, length: int, choices: int
) -> DataFrame:
    """Split candidate spans into one text segment per anchor run and deduplicate the segments.

    The position columns are only meaningful when `copies` is 1.
    """

    def extract_segments(batches: Batches) -> Batches:
        for block in iter_blocks(batches, "text"):
            data, offsets = flatten(block["text"])
            runs, text = (
                find_anchor_runs(data, offsets, length, choices),
                data.tobytes(),
            )
            sizes = runs.windows + length - 1
            for run_slice in iter_block_slices(
                lengths_to_offsets(sizes), 8 * len(text)
            ):
                row_indices, starts = runs.owners[run_slice], runs.starts[run_slice]
                bounds = zip(starts.tolist(), (starts + sizes[run_slice]).tolist())
                yield pa.record_batch(
                    {name: block[name].take(row_indices) for name in _ROW_KEY}
                    | {
                        "start": block["start"].to_numpy()[row_indices]
                        + starts
                        - offsets[row_indices],
                        "copies": block["copies"].take(row_indices),
                        "anchor": runs.anchors[run_slice].view(np.int64),
                        "text": [text[start:end] for start, end in bounds],
                    }
                )

    schema = f"{_POSITION_SCHEMA}, copies long, anchor long, text binary"
    position_aggs = [F.min(name).alias(name) for name in (*_ROW_KEY, "start")]
    return checkpoint_rows(
        map_batches(candidates_df, extract_segments, schema)
        .groupBy("anchor", "text")
        .agg(F.sum("copies").alias("copies"), *position_aggs)
        .withColumn("windows", F.length("text") - length + 1)
    )


def _find_unique_runs(candidates_df: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows that occur exactly once across all candidate spans."""
    bucketed_dfs = []
    choices = _initial_anchor_choices(length)
    while True:
        segments_df = _build_distinct_segments(candidates_df, length, choices)
        sizes_df = segments_df.groupBy("anchor").agg(F.sum("windows").alias("crowd"))
        oversized_df = checkpoint_rows(
            sizes_df.filter(F.col("crowd") > MAX_BUCKET_WINDOWS)
        )
        if choices == 1 or oversized_df.isEmpty():
            break
        flagged_df = lookup_join(segments_df, oversized_df, "anchor", "text", "left")
        bucketed_dfs.append(flagged_df.filter("crowd IS NULL").drop("crowd"))
        candidates_df = flagged_df.filter("crowd IS NOT NULL")
        choices = max(1, choices // 5)
    buckets_df = (
        union_all([*bucketed_dfs, segments_df])
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return map_batches(
        buckets_df,
        partial(_sort_buckets, length=length),
        f"{_POSITION_SCHEMA}, end long",
    )


def _sort_buckets(batches: Batches, length: int) -> Batches:
    for batch in align_batches_to_groups(batches, "anchor"):
        bucket_offsets = find_run_offsets(batch["anchor"].to_numpy())
        for bucket_slice in iter_block_slices(
            lengths_to_offsets(batch["windows"].to_numpy())[bucket_offsets],
            _SORT_BATCH_SIZE,
        ):
            yield _find_unique_in_buckets(
                batch[
                    bucket_offsets[bucket_slice.start] : bucket_offsets[
                        bucket_slice.stop
                    ]
                ],
                length,
            )


def _find_unique_in_buckets(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = flatten(segments["text"])
    window_counts = segments["windows"].to_numpy()
    starts = concat_ranges(offsets[:-1], window_counts)
    bucket_offsets = lengths_to_offsets(window_counts)[
        find_run_offsets(segments["anchor"].to_numpy())
    ]
    suffix_array, is_tied = sort_suffixes(data, starts, bucket_offsets, length)

    # Shift each segment by its index so that runs of unique windows never cross segment boundaries.
    segment_ids = lengths_to_segment_ids(np.diff(offsets))
    unique_starts = suffix_array[~(is_tied | np.roll(is_tied, -1))]
    unique_starts = unique_starts[
        segments["copies"].to_numpy()[segment_ids[unique_starts]] == 1
    ]
    is_unique = np.zeros(len(data) + len(segments), bool)
    is_unique[unique_starts + segment_ids[unique_starts]] = True
    run_bounds = np.flatnonzero(np.diff(is_unique, prepend=False))
    shifted_offsets = offsets[:-1] + np.arange(len(segments))
    run_segment_ids = np.searchsorted(shifted_offsets, run_bounds[::2], "right") - 1
    base_offsets = (segments["start"].to_numpy() - shifted_offsets)[run_segment_ids]
    key_columns = {name: segments[name].take(run_segment_ids) for name in _ROW_KEY}
    return pa.record_batch(
        key_columns
        | {
            "start": base_offsets + run_bounds[::2],
            "end": base_offsets + run_bounds[1::2],
        }
    )
