"""Token ids stored as raw binary shards, with a minimal perfect hash index from document to offset.

    shards/*.ids    raw little-endian token ids, 16-bit if the vocabulary fits, otherwise 32-bit
    index/*.mph     one index partition: a perfect hash function, then a `SLOT_DTYPE` record per key
    contents/       Parquet listing of the documents, since a perfect hash can't enumerate its keys
    manifest.json   the id width, the ordered shard files, and the index files; written last

A key's digest selects an index partition, that partition's hash function selects a slot, and the
slot's fingerprint verifies that the key exists. A lookup therefore takes one probe and one read,
regardless of store size. Each task attempt writes to a unique file name and the manifest lists only
files from attempts that Spark accepted, so files orphaned by a lost executor are never read.
"""

import hashlib
import json
import uuid
import zlib
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import accumulate, chain
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.arrays import binary_array, flatten, lengths_to_offsets
from cabstand.llm.hot_keys import with_group_totals
from cabstand.llm.perfect_hash import PerfectHash
from cabstand.llm.runtime import (
    Batches,
    iter_blocks,
    select_id_and_bytes,
    map_batches,
    split_batches_by_key,
)
from cabstand.llm.tokenizing import ENCODING_BLOCK_BYTES, ID_TYPE, DocumentEncoder
from cabstand.operators.frames import create_literal_df, get_shuffle_partitions
from cabstand.operators.joins import broadcast_if_small
from cabstand.schemas import LONG, TEXT, build_schema
from cabstand.sources.filesystem import qualify_path
from cabstand.sources.task_files import create_file, open_file

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
KEYS_PER_PART = 100_000
# Documents that start within the same chunk of this many tokens are fetched in a single read.
TOKENS_PER_CHUNK = 1 << 20
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")


def _with_digest(keys: DataFrame, num_parts: int) -> DataFrame:
    hashed = keys.withColumn(
        "digest", F.unhex(F.md5(F.concat_ws(":", "copy", "doc_id")))
    )
    return hashed.withColumn("part", F.crc32("digest") % num_parts)


def _digest(doc_id: int | None, copy: int) -> bytes:
    key = f"{copy}" if doc_id is None else f"{copy}:{doc_id}"
    return hashlib.md5(key.encode(), usedforsecurity=False).digest()


def _digests_to_keys(digests: pa.Array) -> np.ndarray:
    return flatten(digests)[0].view("<u8").reshape(-1, 2)


@lru_cache(maxsize=16)
def _load_index_part(path: str) -> tuple[PerfectHash, np.ndarray]:
    with open_file(path) as file:
        perfect_hash, slots = PerfectHash.from_bytes(file.read())
    return perfect_hash, np.frombuffer(slots, SLOT_DTYPE)


def _write_shards(
    docs: DataFrame, folder: str, encoder: DocumentEncoder, id_type: str
) -> None:
    def write_shard(batches: Batches) -> Batches:
        blocks = iter_blocks(batches, "text", ENCODING_BLOCK_BYTES)
        if (first_block := next(blocks, None)) is None:
            return
        name = f"shards/{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.ids"
        rows_written = tokens_written = 0
        with create_file(f"{folder}/{name}") as file:
            for block in chain([first_block], blocks):
                ids, offsets = encoder(block["text"])
                file.write(ids.astype(id_type))
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "file": pa.repeat(name, len(block)),
                        "row": rows_written + np.arange(len(block)),
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                )
                rows_written, tokens_written = rows_written + len(
                    block
                ), tokens_written + len(ids)

    rows = select_id_and_bytes(docs).withColumn("tie", F.xxhash64("text"))
    sorted_rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    schema = "doc_id long, file string, row long, offset long, n_tokens long"
    map_batches(sorted_rows, write_shard, schema).write.parquet(f"{folder}/contents")


def _write_index(entries: DataFrame, folder: str, num_parts: int) -> list[str | None]:
    def write_part(part: pa.Table) -> pa.Table:
        keys = _digests_to_keys(part["digest"].combine_chunks())
        perfect_hash = PerfectHash.build(keys)
        slots = np.zeros(len(keys), SLOT_DTYPE)
        slot_indices = perfect_hash.slots(keys)
        slots["fingerprint"][slot_indices] = keys[:, 0]
        for field in _LOCATION_COLUMNS:
            slots[field][slot_indices] = part[field].to_numpy()
        part_id = part["part"][0].as_py()
        name = f"index/{part_id:08d}-{uuid.uuid4().hex}.mph"
        with create_file(f"{folder}/{name}") as file:
            file.write(perfect_hash.to_bytes() + slots.tobytes())
        return pa.table({"part": [part_id], "file": [name]})

    keyed = _with_digest(entries, num_parts).select(
        "part", "digest", *_LOCATION_COLUMNS
    )
    files = dict(
        keyed.groupBy("part")
        .applyInArrow(write_part, "part long, file string")
        .collect()
    )
    return [files.get(part) for part in range(num_parts)]


def _read_entries(
    spark: SparkSession, folder: str, files: list[str], first_rows: list[int]
) -> DataFrame:
    """Read each document's key and location. `copy` numbers the rows that share a `doc_id`."""
    schema = build_schema(shard=LONG, file=TEXT, first_row=LONG)
    shards = create_literal_df(spark, zip(range(len(files)), files, first_rows), schema)
    numbered = (
        spark.read.parquet(f"{folder}/contents")
        .join(broadcast_if_small(shards), "file")
        .select(
            "doc_id",
            (F.col("first_row") + F.col("row")).alias("row"),
            *_LOCATION_COLUMNS,
        )
    )
    return with_group_totals(numbered, "doc_id", "row", first=F.min("row")).select(
        "doc_id", (F.col("row") - F.col("first")).alias("copy"), *_LOCATION_COLUMNS
    )


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store, keyed by `doc_id` and a `copy` number that distinguishes duplicates.

    The folder must be accessible to both Spark and Arrow: a mounted path, HDFS, S3 or GCS.
    """

    folder: str
    id_type: str
    shard_files: list[str]
    first_rows: list[int]
    first_ids: list[int]
    index_files: list[str | None]

    @classmethod
    def write(cls, docs: DataFrame, folder: str, encoder: DocumentEncoder) -> Self:
        """Tokenize all documents into a new store, in ascending `doc_id` order.

        A null or empty text is stored as just the end-of-document token. Null `doc_id`s sort first.
        Rows with the same `doc_id` are all stored as copies 0, 1 and so on, ordered by text hash.
        Empty input produces an empty store. Fails if the folder already contains a store.
        """
        spark = docs.sparkSession
        folder = qualify_path(spark, folder)
        id_type = "<u2" if encoder.largest_id() < 1 << 16 else "<u4"
        _write_shards(docs, folder, encoder, id_type)
        by_file = spark.read.parquet(f"{folder}/contents").groupBy("file")
        shard_stats = sorted(by_file.agg(F.count("*"), F.sum("n_tokens")).collect())
        files = [file for file, _, _ in shard_stats]
        first_rows = list(
            accumulate((n_rows for _, n_rows, _ in shard_stats), initial=0)
        )
        first_ids = list(
            accumulate((n_tokens for _, _, n_tokens in shard_stats), initial=0)
        )
        num_parts = max(
            get_shuffle_partitions(docs), ceil(first_rows[-1] / KEYS_PER_PART)
        )
        index_files = _write_index(
            _read_entries(spark, folder, files, first_rows), folder, num_parts
        )
        store = cls(folder, id_type, files, first_rows, first_ids, index_files)
        manifest = {
            name: value for name, value in asdict(store).items() if name != "folder"
        }
        with create_file(f"{folder}/manifest.json") as file:
            file.write(json.dumps(manifest).encode())
        return store

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open an existing store from its manifest."""
        with open_file(f"{folder.rstrip('/')}/manifest.json") as file:
            return cls(folder.rstrip("/"), **json.loads(file.read()))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None. Works without Spark, e.g. in a training loop."""
        digest = _digest(doc_id, copy)
        hits, slots = self._probe(
            zlib.crc32(digest) % len(self.index_files), pa.array([digest])
        )
        return (
            self._read(*(int(slots[field][0]) for field in _LOCATION_COLUMNS))
            if len(hits)
            else None
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` and `copy` of every document."""
        entries = _read_entries(spark, self.folder, self.shard_files, self.first_rows)
        return entries.select("doc_id", "copy")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch one row per distinct key: `doc_id`, `copy`, `start`, `n_tokens`, `ids`.

        `start` is the document's global token offset, and `ids` holds 32-bit token ids. Unknown
        keys are skipped. If `keys` has no `copy` column, it defaults to 0.
        """
        copy = F.col("copy") if "copy" in keys.columns else F.lit(0)
        requested = keys.select(
            F.col("doc_id").cast("long"), copy.cast("long").alias("copy")
        )
        hashed = _with_digest(
            requested.filter("copy IS NOT NULL").distinct(), len(self.index_files)
        )
        locations = map_batches(
            hashed.repartition("part").sortWithinPartitions("part"),
            self._look_up,
            "doc_id long, copy long, shard long, offset long, n_tokens long",
        ).withColumn("stretch", F.expr(f"offset DIV {TOKENS_PER_CHUNK}"))
        return map_batches(
            locations.repartition("shard", "stretch").sortWithinPartitions(
                "shard", "offset"
            ),
            self._read_stretches,
            "doc_id long, copy long, start long, n_tokens long, ids binary",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, with the same schema as `fetch`."""
        return self.fetch(self.keys(spark))

    def _probe(self, part: int, digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the digests found in an index partition, and their slots."""
        if self.index_files[part] is None:
            return np.zeros(0, np.int64), np.zeros(0, SLOT_DTYPE)
        perfect_hash, slots = _load_index_part(
            f"{self.folder}/{self.index_files[part]}"
        )
        keys = _digests_to_keys(digests)
        slot_indices = perfect_hash.slots(keys)
        hits = np.flatnonzero(
            (slot_indices >= 0) & (slots["fingerprint"][slot_indices] == keys[:, 0])
        )
        return hits, slots[slot_indices[hits]]

    def _read(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with open_file(f"{self.folder}/{self.shard_files[shard]}") as file:
            data = file.read_at(n_tokens * itemsize, offset * itemsize)
        return np.frombuffer(data, self.id_type, n_tokens)

    def _look_up(self, batches: Batches) -> Batches:
        for batch in split_batches_by_key(batches, "part"):
            hits, slots = self._probe(batch["part"][0].as_py(), batch["digest"])
            keys = {name: batch[name].take(hits) for name in ("doc_id", "copy")}
            yield pa.record_batch(
                keys
                | {name: slots[name].astype(np.int64) for name in _LOCATION_COLUMNS}
            )

    def _read_stretches(self, batches: Batches) -> Batches:
        for batch in split_batches_by_key(batches, "shard", "stretch"):
            shard = batch["shard"][0].as_py()
            offsets, lengths = batch["offset"].to_numpy(), batch["n_tokens"].to_numpy()
            starts = offsets - offsets[0]
            chunk = self._read(shard, int(offsets[0]), int(starts[-1] + lengths[-1]))
            doc_tokens = [
                chunk[start : start + length] for start, length in zip(starts, lengths)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "copy": batch["copy"],
                    "start": self.first_ids[shard] + offsets,
                    "n_tokens": lengths,
                    "ids": binary_array(
                        np.concatenate(doc_tokens, dtype=ID_TYPE),
                        lengths_to_offsets(lengths),
                    ),
                }
            )
