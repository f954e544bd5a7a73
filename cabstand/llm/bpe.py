"""Byte-level BPE encoding and decoding, using a hierarchical bitmap as the merge priority queue.

Encoding matches tiktoken: within each match of the split pattern, the adjacent parts whose
concatenation has the lowest rank are merged, leftmost first, until no pair has a rank. Merges never
rescan the pre-token, so the cost per byte is about the same for a megabyte as for a single word.
"""

import base64
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import binary_array, flatten
from cabstand.llm.runtime import Batches, iter_blocks, select_id_and_bytes, map_batches
from cabstand.llm.tokenizing import ENCODING_BLOCK_BYTES, ID_TYPE, PieceCache

# GPT-2 style pre-tokenization: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class RankQueue:
    """A priority queue of candidate merge positions, with one bucket per rank.

    A three-level bitmap tracks non-empty buckets: each leaf covers 64 buckets, each branch covers
    64 leaves, and `occupied` covers all branches. Three find-first-set steps give the lowest rank.
    """

    __slots__ = ("occupied", "_branches", "_leaves", "_buckets")

    def __init__(self, num_ranks: int):
        self.occupied = 0
        self._branches = [0] * ((num_ranks >> 12) + 1)
        self._leaves = [0] * ((num_ranks >> 6) + 1)
        self._buckets: list[list[int]] = [[] for _ in range(num_ranks)]

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position with the given rank."""
        bucket = self._buckets[rank]
        if not bucket:
            self._leaves[rank >> 6] |= 1 << (rank & 63)
            self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.occupied |= 1 << (rank >> 12)
        heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        """Remove and return the lowest-ranked `(rank, position)`, taking the leftmost on ties."""
        root_mask = self.occupied
        branch = (root_mask & -root_mask).bit_length() - 1
        leaf_mask = self._branches[branch]
        leaf = (branch << 6) + (leaf_mask & -leaf_mask).bit_length() - 1
        bucket_mask = self._leaves[leaf]
        rank = (leaf << 6) + (bucket_mask & -bucket_mask).bit_length() - 1
        bucket = self._buckets[rank]
        position = heappop(bucket)
        if not bucket:
            self._leaves[leaf] = bucket_mask = bucket_mask & (bucket_mask - 1)
            if not bucket_mask:
                self._branches[branch] = leaf_mask = leaf_mask & (leaf_mask - 1)
                if not leaf_mask:
                    self.occupied = root_mask & (root_mask - 1)
        return rank, position


class BytePairEncoder:
    """Encodes strings using a mapping from token bytes to ranks, which are also the token IDs."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)

    def encode(self, text: str) -> list[int]:
        """Encode a string as token IDs."""
        ids: list[int] = []
        for pre_token in SPLIT_PATTERN.findall(text):
            ids += self.merge(pre_token.encode())
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token IDs."""
        get_rank = self._ranks.get
        queue = self._queue
        size = len(data)
        if (token_id := get_rank(data)) is not None:
            return [token_id]
        push, pop = queue.push, queue.pop
        # Store the parts as a doubly linked list indexed by start position.
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        # The current rank of each adjacent pair. Queue entries with a different rank are stale.
        pair_ranks = [
            get_rank(data[start : start + 2]) for start in range(size - 1)
        ] + [None]
        for start, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, start)
        while queue.occupied:
            rank, start = pop()
            if pair_ranks[start] != rank:
                continue
            right = next_pos[start]
            next_pos[start] = end = next_pos[right]
            prev_pos[end] = start
            pair_ranks[right] = None
            pair_ranks[start] = rank = (
                get_rank(data[start : next_pos[end]]) if end < size else None
            )
            if rank is not None:
                push(rank, start)
            if start:
                left = prev_pos[start]
                pair_ranks[left] = rank = get_rank(data[left:end])
                if rank is not None:
                    push(rank, left)
        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[data[start : next_pos[start]]])
            start = next_pos[start]
        return ids


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a tiktoken rank file, which has one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, rank_file.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _get_cached_encoder(rank_file: bytes) -> PieceCache:
    encoder = BytePairEncoder(parse_ranks(rank_file))
    return PieceCache(lambda pieces: list(map(encoder.encode, pieces)))


@lru_cache(maxsize=1)
def _load_tokens_by_id(rank_file: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _encode_batches(batches: Batches, rank_file: bytes) -> Batches:
    for block in iter_blocks(batches, "text", ENCODING_BLOCK_BYTES):
        ids = _get_cached_encoder(rank_file)(block["text"])
        yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids})


def _decode_batches(batches: Batches, rank_file: bytes) -> Batches:
    for block in iter_blocks(batches, "ids"):
        ids, id_offsets = flatten(block["ids"])
        tokens = _load_tokens_by_id(rank_file).take(ids.view(ID_TYPE))
        if tokens.null_count:
            raise IndexError("an id has no token in this vocabulary")
        data, offsets = flatten(tokens)
        decoded = binary_array(data, offsets[id_offsets // ID_TYPE.itemsize])
        yield block.append_column("decoded", decoded)


class BytePairCodec:
    """Encodes and decodes DataFrames using a tiktoken rank file, without a shuffle.

    Each input row yields one output row, regardless of its ID. Null is treated as empty, and there
    are no special tokens. `ids` packs little-endian uint32 token IDs into one binary value.
    """

    _DECODED = "doc_id long, ids binary, decoded binary"

    def __init__(self, rank_path: str):
        self._rank_file = Path(rank_path).read_bytes()

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize the `text` column, returning `doc_id` and `ids`."""
        return map_batches(
            select_id_and_bytes(docs_df), self._encode, "doc_id long, ids binary"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `ids` and the `decoded` bytes. Unknown token IDs raise an error."""
        ids = F.coalesce("ids", F.lit(b"")).alias("ids")
        input_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
        return map_batches(input_df, self._decode, self._DECODED)

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs_df))` using one Python worker per task instead of two."""
        return map_batches(
            select_id_and_bytes(docs_df), self._round_trip, self._DECODED
        )

    def _encode(self, batches: Batches) -> Batches:
        return _encode_batches(batches, self._rank_file)

    def _decode(self, batches: Batches) -> Batches:
        return _decode_batches(batches, self._rank_file)

    def _round_trip(self, batches: Batches) -> Batches:
        return self._decode(self._encode(batches))
