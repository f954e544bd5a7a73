"""Test suffix sorting against `sorted` and span removal against brute-force window counts."""

import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabstand.llm import queries, repeated_spans
from cabstand.llm.anchors import find_anchor_runs
from cabstand.llm.arrays import lengths_to_offsets
from cabstand.llm.repeated_spans import remove_repeated_spans, strip_repeated_text
from cabstand.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_prose, table

REPETITIVE = st.lists(
    st.sampled_from(
        [b"a", b"\xff", b"\x00", b"ab" * 9, b"a" * 30, b"the quick brown fox "]
    ),
    max_size=25,
).map(b"".join)


def expected_removals(rows, length: int):
    texts = [(text or "").encode() for _, text in rows]
    window_starts = [range(len(text) - length + 1) for text in texts]
    counts = Counter(
        hash(text[i : i + length])
        for text, starts in zip(texts, window_starts)
        for i in starts
    )
    for (doc_id, _), text, starts in zip(rows, texts, window_starts):
        removal_mask = np.zeros(len(text), bool)
        for i in starts:
            if counts[hash(text[i : i + length])] > 1:
                removal_mask[i : i + length] = True
        num_spans = sum(is_removed for is_removed, _ in groupby(removal_mask.tolist()))
        yield doc_id, len(text), num_spans, np.frombuffer(text, np.uint8)[
            ~removal_mask
        ].tobytes()


def collect_removals(spark, rows, length: int) -> Counter:
    result_df = remove_repeated_spans(table(spark, rows), length)
    return to_multiset(
        result_df.select("document.doc_id", "n_bytes", F.size("spans"), "kept")
    )


@settings(deadline=None, database=None)
@given(REPETITIVE, st.integers(1, 50), st.integers(1, 400))
def test_sort_suffixes_sorts_each_bucket_and_flags_ties(text, depth, bucket_size):
    text += b"a" * depth
    starts = np.arange(len(text) - depth + 1)
    bucket_offsets = np.append(starts[::bucket_size], len(starts))
    order, is_tied = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, bucket_offsets, depth
    )
    for start, stop in pairwise(bucket_offsets):
        prefixes = [text[i : i + depth] for i in order[start:stop]]
        assert sorted(order[start:stop]) == list(range(start, stop))
        assert prefixes == sorted(prefixes)
        assert list(is_tied[start:stop]) == [
            False,
            *(a == b for a, b in pairwise(prefixes)),
        ]


@settings(deadline=None, database=None)
@given(
    st.lists(REPETITIVE, min_size=1, max_size=4), st.integers(1, 40), st.integers(1, 40)
)
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, length, num_candidates
):
    joined = b"".join(texts)
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    runs = find_anchor_runs(
        np.frombuffer(joined, np.uint8), offsets, length, min(num_candidates, length)
    )
    covered_starts, anchors = [], {}
    for _, start, num_windows, anchor, is_recurring in zip(*runs):
        windows = [joined[i : i + length] for i in range(start, start + num_windows)]
        assert is_recurring or len(set(windows)) == len(windows)
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        covered_starts += range(start, start + num_windows)
    assert covered_starts == [
        i for a, b in pairwise(offsets) for i in range(a, b - length + 1)
    ]


def test_span_removal_handles_edge_cases_and_match_boundaries(spark):
    exact, short, split = (
        generate_prose(99, seed)[:size] for seed, size in ((1, 200), (2, 199), (3, 300))
    )
    texts = [
        f"<{exact}>",
        f"[{exact}]",
        exact,
        f"<{short}>",
        f"[{short}]",
        "ab" * 100,
        "ab" * 101,
    ]
    texts += [
        split,
        split[:150],
        split[150:],
        generate_prose(60, 4) + "#" + generate_prose(60, 4),
        "q" * 200,
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (0, generate_prose(70, 5)),
        (None, generate_prose(70, 5)),
    ]
    assert collect_removals(spark, rows, 200) == to_multiset(
        expected_removals(rows, 200)
    )


def test_oversized_buckets_are_split_without_losing_matches(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(repeated_spans, "MAX_BUCKET_WINDOWS", 40)
    passage = generate_prose(14, 1)
    rng = random.Random(2)
    texts = [
        generate_prose(9, i) + passage[rng.randrange(50) :] + generate_prose(9, -i)
        for i in range(2, 120)
    ]
    texts += ["".join(rng.choices("ab", (12, 1), k=300)) for _ in range(9)]
    rows = list(enumerate(texts))
    assert collect_removals(spark, rows, 40) == to_multiset(expected_removals(rows, 40))


def test_strip_repeated_text_preserves_schema_and_utf8_boundaries(spark):
    passage = generate_prose(50, 1)
    rows = [
        (1, f"oneé{passage}é."),
        (2, f"two©{passage}è."),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = table(spark, rows).withColumn("n_chars", F.lit(-1))
    cleaned_df = strip_repeated_text(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        [(1, "one.", 4), (2, "two.", 4), (4, None, -1), (5, "", -1)]
    )


@pytest.mark.parametrize("rows", [[], [(1, "short")]])
def test_empty_table_or_text_shorter_than_window(spark, rows):
    assert collect_removals(spark, rows, 200) == to_multiset(
        expected_removals(rows, 200)
    )


def test_sample_document_removals_match_brute_force(spark, sample_dir, sample_rows):
    assert to_multiset(queries.removed_repeats(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(cleaned),
            num_spans,
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, size, num_spans, cleaned in expected_removals(sample_rows, 200)
    )
