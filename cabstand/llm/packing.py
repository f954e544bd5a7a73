"""Pack documents into training sequences using best-fit decreasing bin packing.

A document longer than the context window is first split into as many full windows as possible. The
remainder and all shorter documents are never split: in descending length order, each is assigned to
the open window with the smallest sufficient capacity (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024).

Documents are hash-partitioned into pools of a few thousand, which are packed in parallel. This
bounds task memory, mixes sources, and makes the result independent of the input partitioning.
"""

from collections.abc import Iterable, Iterator
from itertools import count, groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import binary_array, lengths_to_segment_ids, concat_ranges
from cabstand.llm.runtime import (
    Batches,
    iter_blocks,
    select_id_and_bytes,
    map_batches,
    split_batches_by_key,
)
from cabstand.llm.tokenizing import ENCODING_BLOCK_BYTES, ID_TYPE, DocumentEncoder
from cabstand.operators.frames import get_shuffle_partitions

CONTEXT_LENGTH = 2048
POOL_DOCUMENTS = 4096
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long"
)


class OpenWindows:
    """Open windows indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, window_id: int, capacity: int) -> None:
        """Register a window with its remaining capacity."""
        self._windows[capacity].append(window_id)
        self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length`. Return its id and capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        window_id = self._windows[capacity].pop()
        if not self._windows[capacity]:
            self._set(capacity, 0)
        return window_id, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node >>= 1


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based window id and offset. Items must have 1 to `window` tokens."""
    window_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    open_windows = OpenWindows(window)
    id_counter = count()
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        window_id, capacity = open_windows.take_tightest(length) or (
            next(id_counter),
            window,
        )
        window_ids[item], offsets[item] = window_id, window - capacity
        open_windows.add(window_id, capacity - length)
    return window_ids, offsets


def _tokenize_and_split(
    block: pa.RecordBatch, encoder: DocumentEncoder, window: int
) -> pa.RecordBatch:
    ids, offsets = encoder(block["text"])
    doc_tokens = np.diff(offsets)
    piece_counts = -(-doc_tokens // window)
    doc_indices = lengths_to_segment_ids(piece_counts)
    start = concat_ranges(0, piece_counts) * window
    bounds = np.append(offsets[doc_indices] + start, offsets[-1])
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": start,
            "length": np.diff(bounds),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": binary_array(ids, bounds),
        }
    )


def _pack_pool(
    piece_batches: Iterable[pa.RecordBatch],
    sequence_ids: Iterator[int],
    window: int,
    max_buffered: int,
) -> Batches:
    def assign_sequences(pieces: pa.RecordBatch) -> pa.RecordBatch:
        window_ids, offsets = best_fit_decreasing(pieces["length"].to_numpy(), window)
        allocated_ids = np.fromiter(
            sequence_ids, np.int64, window_ids.max(initial=-1) + 1
        )
        assigned = pieces.append_column(
            "sequence_id", pa.array(allocated_ids[window_ids])
        )
        return assigned.append_column("offset", pa.array(offsets))

    buffer: list[pa.RecordBatch] = []
    for pieces in piece_batches:
        is_full = pieces["length"].to_numpy() == window
        yield assign_sequences(pieces.filter(is_full))
        buffer.append(pieces.filter(~is_full))
        # Only duplicate rows, which share a hash, can skew a pool this far beyond its target size.
        if sum(map(len, buffer)) >= max_buffered:
            yield assign_sequences(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield assign_sequences(pa.concat_batches(buffer))


def pack_documents(
    docs_df: DataFrame,
    encoder: DocumentEncoder,
    window: int = CONTEXT_LENGTH,
    docs_per_pool: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Return one row per document piece, assigned to a sequence of at most `window` tokens.

    The columns are `doc_id`, the piece's `start` and `length` within the document's `doc_tokens`
    tokens, its token `ids`, `sequence_id` and `offset`. Sequence ids are unique but may have gaps.
    Null or empty text encodes to just the EOS token. Every row is packed, including duplicates and
    rows with a null id. Ties in length are broken by `doc_id`.
    """
    texts_df = select_id_and_bytes(docs_df)
    num_pools = max(1, ceil(texts_df.count() / docs_per_pool))

    def pack_partition(batches: Batches) -> Batches:
        split_batches = split_batches_by_key(batches, "pool")
        for pool_id, pool_batches in groupby(
            split_batches, lambda batch: batch["pool"][0].as_py()
        ):
            blocks = iter_blocks(pool_batches, "text", ENCODING_BLOCK_BYTES)
            pieces = (_tokenize_and_split(block, encoder, window) for block in blocks)
            yield from _pack_pool(
                pieces, count(pool_id, num_pools), window, 2 * docs_per_pool
            )

    partitioned_df = (
        texts_df.withColumn("draw", F.xxhash64("doc_id", "text"))
        .withColumn("pool", F.pmod("draw", F.lit(num_pools)).cast("int"))
        .repartitionById(min(num_pools, get_shuffle_partitions(texts_df)), "pool")
        .sortWithinPartitions("pool", "doc_id", "draw")
    )
    return map_batches(partitioned_df, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int = 0, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `piece_offsets` and padded `ids`.

    A sequence is padded to `window` tokens unless its length is a power of two.
    """
    length = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(length) == 1, 0).otherwise(window - length).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("piece_offsets"),
            F.concat(token_ids, padding).alias("ids"),
        )
    )
