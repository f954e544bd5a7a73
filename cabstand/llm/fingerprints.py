"""Document fingerprints based on a homomorphic multiset hash of paragraphs.

SHAKE128 hashes each paragraph to 256 signed 16-bit integers, and a fingerprint is the sum of these
vectors modulo 2^32 (based on Bellare and Micciancio's lattice hash, 1997). It depends on paragraph
counts but not their order, and can be updated incrementally on insertion or deletion. The lanes are
wider than the values added to them, so sums rarely overflow, and the cosine similarity of two
fingerprints estimates their paragraph overlap.

A paragraph is a non-empty line. Null text and text without paragraphs hash to the zero vector. The
fingerprint operations are column expressions: they need no shuffle and do not affect a DataFrame's
rows or other columns.
"""

from collections.abc import Callable
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.runtime import map_blocks, to_utf8_bytes

LANES = 256
_PARAGRAPH_BATCH_SIZE = 4_096


def _multiset_hashes(texts: pa.Array) -> pa.Array:
    sums = np.zeros((len(texts), LANES), np.int32)
    for total, text in zip(sums, texts.to_pylist()):
        paragraphs = list(filter(None, text.split(b"\n")))
        for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
            batch = paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
            digests = b"".join(
                shake_128(paragraph).digest(2 * LANES) for paragraph in batch
            )
            total += (
                np.frombuffer(digests, "<i2")
                .reshape(-1, LANES)
                .sum(axis=0, dtype=np.int32)
            )
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * LANES, sums.ravel())


def fingerprint(text: Column | str) -> Column:
    """Compute a document's fingerprint as an array of `LANES` integers."""
    return map_blocks(_multiset_hashes, "array<int>", to_utf8_bytes(text))


def _wrap_int32(lane: Column) -> Column:
    return F.shiftright(F.shiftleft(lane, 32), 32).cast("int")


def _combine_lanes(left: Column | str, right: Column, combine: Callable) -> Column:
    return F.zip_with(left, right, lambda a, b: _wrap_int32(combine(a.cast("long"), b)))


def insert_paragraphs(fingerprint_col: Column | str, text: Column | str) -> Column:
    """Add the paragraphs in `text` to a fingerprint, regardless of insertion position."""
    return _combine_lanes(fingerprint_col, fingerprint(text), lambda a, b: a + b)


def delete_paragraphs(fingerprint_col: Column | str, text: Column | str) -> Column:
    """Remove one occurrence of each paragraph in `text` from a fingerprint."""
    return _combine_lanes(fingerprint_col, fingerprint(text), lambda a, b: a - b)


def checksum(fingerprint_col: Column | str) -> Column:
    """Return a fingerprint's SHA-256 hex digest, for use in equality checks."""
    return F.sha2(F.to_json(fingerprint_col), 256)


def fingerprint_similarity(left: str, right: str) -> Column:
    """Return the similarity of two fingerprint columns in [0, 1], exactly 1 if they are equal.

    Otherwise, estimate the cosine similarity of their paragraph counts to within about 1/16.
    """

    def dot(a: str, b: str) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    cosine = F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    clamped = F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    return F.when(F.col(left) == F.col(right), 1.0).otherwise(clamped)


def compare_edits(edits_df: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with those of its edited version and another document.

    `edits_df` has `doc_id`, `text`, `edited` and `next` (another document's text). Returns one row
    per input row, with fingerprint checksums and the similarity of `text` to `edited` and `next`.
    """
    text, edited = (F.coalesce(name, F.lit("")) for name in ("text", "edited"))
    fingerprints_df = edits_df.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        *(fingerprint(name).alias(name) for name in ("text", "edited", "next")),
    )
    return fingerprints_df.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        checksum("text").alias("fingerprint"),
        checksum("edited").alias("edited_fingerprint"),
        fingerprint_similarity("text", "edited").alias("near_edited"),
        fingerprint_similarity("text", "next").alias("near_next"),
    )
