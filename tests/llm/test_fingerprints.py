"""Test multiset fingerprint equality, homomorphic updates and similarity estimates."""

from collections import Counter
from hashlib import shake_128

import numpy as np
import pytest

from cabstand.llm import fingerprints
from cabstand.llm.fingerprints import LANES, checksum, fingerprint
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_prose, table

PARAGRAPHS = [generate_prose(20, seed) for seed in range(40)]


def reference_fingerprint(text: str | None) -> tuple[int, ...]:
    total = np.zeros(LANES, np.int64)
    for paragraph, count in Counter(filter(None, (text or "").split("\n"))).items():
        vector = np.frombuffer(shake_128(paragraph.encode()).digest(2 * LANES), "<i2")
        total += count * vector.astype(np.int64)
    return tuple((total + 2**31) % 2**32 - 2**31)


def test_fingerprint_handles_edge_cases_and_overflow(spark):
    rows = [*EDGE_CASE_ROWS, (1, "again\n" * 140_000)]
    result = table(spark, rows).select("doc_id", fingerprint("text")).collect()
    assert to_multiset(
        (doc_id, tuple(lanes)) for doc_id, lanes in result
    ) == to_multiset((doc_id, reference_fingerprint(text)) for doc_id, text in rows)
    assert table(spark, []).select(fingerprint("text")).collect() == []


def test_checksum_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nb", "a b\nc", None, ""]
    docs_df = table(spark, enumerate(texts))
    checksums = dict(docs_df.select("doc_id", checksum(fingerprint("text"))).collect())
    assert (
        checksums[0] == checksums[1]
        and checksums[5] == checksums[6]
        and len(set(checksums.values())) == 5
    )


def test_incremental_updates_match_full_recompute(spark):
    repeated_text = "again\n" * 70_000
    texts = "a\nb\nb\n" + repeated_text, "c\n" + repeated_text, "b"
    changes_df = spark.createDataFrame([texts], ["old", "new", "gone"])
    after_insert = fingerprints.insert_paragraphs(fingerprint("old"), "new")
    (lanes,) = changes_df.select(
        fingerprints.delete_paragraphs(after_insert, "gone")
    ).first()
    assert tuple(lanes) == reference_fingerprint("c\nb\na\n" + 2 * repeated_text)


def test_similarity_approximates_paragraph_overlap(spark):
    text = "\n".join(PARAGRAPHS[:20])
    rows = [
        (shift, text, "\n".join(PARAGRAPHS[shift : shift + 20]), None)
        for shift in (0, 2, 10, 20)
    ]
    schema = "doc_id long, text string, edited string, next string"
    edits_df = spark.createDataFrame([*rows, (None, None, "", "x")], schema)
    result = {row.doc_id: row for row in fingerprints.compare_edits(edits_df).collect()}
    for shift in (2, 10, 20):
        assert result[shift].near_edited == pytest.approx(1 - shift / 20, abs=0.15)
    assert result[0].near_edited == result[None].near_edited == 1
    assert {row.near_next for row in result.values()} == {0}
