"""Sharded lookup tables from 64-bit keys to numeric values, too large to shuffle as Spark rows.

A table has one row per `shard`, with its `entries` stored as a compressed array. Tasks likewise
send one message of entries to each shard, so an entry costs a few bytes instead of a row. Entries
are NumPy records, sorted within each message by their first field, `key`.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import find_run_offsets
from cabstand.llm.runtime import (
    Batches,
    map_batches,
    split_batches_by_key,
    checkpoint_rows,
)
from cabstand.operators.frames import get_shuffle_partitions

MESSAGE_SCHEMA = "sender long, shard int, entries binary"
# A hot key arrives once from every sender, so merge the buffer whenever it reaches these limits.
WAITING_ENTRIES = 1 << 21
WAITING_PARCELS = 1 << 14


def make_records(kind: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    entries = np.zeros(len(fields["key"]), kind)
    for name, values in fields.items():
        entries[name] = values
    return entries


def pack(values: np.ndarray) -> bytes:
    """Compress an array with Zstandard after delta-encoding any keys and byte-shuffling."""
    if "key" in (values.dtype.names or ()):
        values = values.copy()
        values["key"][1:] = np.diff(values["key"])
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def unpack(packed: bytes, kind: np.dtype) -> np.ndarray:
    """Decompress an array serialized by `pack`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        kind.itemsize, -1
    )
    values = byte_planes.T.flatten().view(kind)
    if "key" in (kind.names or ()):
        values["key"] = values["key"].cumsum()
    return values


def _argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    return np.sort(shards.astype(np.int64) << 32 | np.arange(len(shards))) & 0xFFFFFFFF


def build_shard_messages(
    sender: int, entries: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    """Group entries into one `MESSAGE_SCHEMA` row per destination shard."""
    order = _argsort_by_shard(shards)
    entries, shards = entries.take(order), shards[order]
    offsets = find_run_offsets(shards)
    packed = [pack(entries[start:stop]) for start, stop in pairwise(offsets)]
    return pa.record_batch(
        {
            "sender": np.full(len(packed), sender),
            "shard": shards[offsets[:-1]].astype(np.int32),
            "entries": pa.array(packed, pa.binary()),
        }
    )


def restore_request_order(
    responses: pa.Table, shards: np.ndarray, kind: np.dtype
) -> np.ndarray:
    """Return one sender's responses in request order, given the shard of each requested key."""
    parts = [
        unpack(packed, kind)
        for packed in responses.sort_by("shard")["entries"].to_pylist()
    ]
    values = np.zeros(len(shards), kind)
    values[_argsort_by_shard(shards)] = np.concatenate([values[:0], *parts])
    return values


def _merge_partial_sums(
    parts: Sequence[np.ndarray], sum_fields: Sequence[str]
) -> np.ndarray:
    entries = np.concatenate(parts)
    order = np.argsort(entries["key"], kind="stable")
    run_starts = find_run_offsets(entries["key"][order])[:-1]
    merged = entries.take(order[run_starts])
    for name in sum_fields:
        merged[name] = np.add.reduceat(entries[name][order], run_starts)
    return merged


def sum_by_key(parts: Iterable[np.ndarray], sum_fields: Sequence[str]) -> np.ndarray:
    """Sum `sum_fields` by key, merging incrementally so memory doesn't grow with the part count."""
    buffer, pending_entries = [], 0
    for part in parts:
        if pending_entries >= WAITING_ENTRIES or len(buffer) > WAITING_PARCELS:
            buffer = [_merge_partial_sums(buffer, sum_fields)]
            pending_entries = 0
        buffer.append(part)
        pending_entries += len(part)
    return _merge_partial_sums(buffer, sum_fields)


def _shuffle_to_shards(messages: DataFrame, shards: int) -> DataFrame:
    partitioned = messages.repartitionById(
        min(shards, get_shuffle_partitions(messages)), "shard"
    )
    return partitioned.sortWithinPartitions("shard", "sender")


@dataclass(frozen=True)
class ShardedTable:
    """A lookup table stored as `rows` of `shard` and packed `entries` of dtype `kind`."""

    KEY = np.dtype([("key", "<u8")])

    rows: DataFrame
    shards: int
    kind: np.dtype

    @classmethod
    def from_sums(
        cls,
        messages: DataFrame,
        shards: int,
        kind: np.dtype,
        sum_fields: Sequence[str],
        finalize: Callable[[int, np.ndarray], None] = lambda shard, entries: None,
    ) -> "ShardedTable":
        """Merge messages, summing `sum_fields` by key. `finalize` may then mutate each shard."""

        def merge_messages(batches: Batches) -> Batches:
            shard_batches = split_batches_by_key(batches, "shard")
            for shard, group in groupby(
                shard_batches, lambda batch: batch["shard"][0].as_py()
            ):
                payloads = (
                    cell.as_py() for batch in group for cell in batch["entries"]
                )
                merged = sum_by_key(
                    (unpack(packed, kind) for packed in payloads), sum_fields
                )
                finalize(shard, merged)
                yield pa.record_batch(
                    {"shard": np.int32([shard]), "entries": [pack(merged)]}
                )

        rows = map_batches(
            _shuffle_to_shards(messages, shards),
            merge_messages,
            "shard int, entries binary",
        )
        return cls(checkpoint_rows(rows), shards, kind)

    def look_up(self, requests: DataFrame, response_dtype: np.dtype) -> DataFrame:
        """Return a message of `response_dtype` records for each request message of `KEY` records.

        Unknown keys return zeros. Each task loads one shard at a time and streams its requests.
        """
        entry_dtype, key_dtype = self.kind, self.KEY

        def serve_requests(batches: Batches) -> Batches:
            current_shard, entries, keys = None, None, None
            for batch in batches:
                responses = []
                for sender, shard, packed in zip(*batch.to_pydict().values()):
                    if shard != current_shard:
                        entries = (
                            unpack(packed, entry_dtype)
                            if sender is None
                            else np.zeros(1, entry_dtype)
                        )
                        current_shard, keys = shard, entries["key"].copy()
                    if sender is not None:
                        requested_keys = unpack(packed, key_dtype)["key"]
                        matches = entries.take(
                            keys.searchsorted(requested_keys), mode="clip"
                        )
                        matches[matches["key"] != requested_keys] = 0
                        responses.append(
                            pack(
                                matches[list(response_dtype.names)].astype(
                                    response_dtype
                                )
                            )
                        )
                headers = batch.drop_null().drop_columns("entries")
                yield headers.append_column("entries", pa.array(responses, pa.binary()))

        # A shard's data row has a null sender, so it sorts before the requests for that shard.
        shard_rows = self.rows.select(
            F.lit(None).cast("long").alias("sender"), "shard", "entries"
        )
        return map_batches(
            _shuffle_to_shards(shard_rows.union(requests), self.shards),
            serve_requests,
            MESSAGE_SCHEMA,
        )
