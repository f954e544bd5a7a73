"""A word-level Katz backoff language model, trained and applied without broadcasting any table.

    P(w | v) = d(c(v w)) c(v w) / c(v)   if the bigram was seen, else backoff(v) P(w)
    P(w)     = d(c(w)) c(w) / N          if the word was seen, else the mass reserved by discounting

Here d is the Good-Turing discount, and backoff(v) normalises each context's probabilities to sum to
exactly 1. If discounting reserves no mass, the denominator is incremented by one instead, so no
text has zero probability. N-grams are not pruned.

Text is lower-cased (A-Z only) and tokenised on ASCII whitespace. An end token terminates each text
and also serves as the context of its first word. Words, bigrams and contexts are stored in three
`ShardedTable`s. Texts are processed in blocks, and keys are deduplicated within each block before
counts or lookup requests are shuffled.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from math import ceil
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.arrays import mix64, lengths_to_offsets, find_run_offsets
from cabstand.llm.runtime import (
    Batches,
    iter_blocks,
    map_batches,
    checkpoint_rows,
    to_utf8_bytes,
)
from cabstand.llm.sharded import (
    MESSAGE_SCHEMA,
    ShardedTable,
    restore_request_order,
    pack,
    build_shard_messages,
    make_records,
    unpack,
)
from cabstand.llm.words import Words
from cabstand.operators.frames import get_shuffle_partitions
from cabstand.sources.filesystem import read_bytes, temporary_folder, write_bytes

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
TOKENS_PER_SHARD = 1_500_000
BLOCK_BYTES = 8 << 20

_WORD = np.dtype([("key", "<u8"), ("id", "<u4"), ("count", "<i8")])
_BIGRAM = np.dtype([("key", "<u8"), ("count", "<i8"), ("word_count", "<i8")])
_CONTEXT = np.dtype(
    [("key", "<u8"), ("total", "<i8"), ("backoff", "<f8"), ("covered", "<f8")]
)
_KNOWN_WORD = np.dtype([("key", "<u8"), ("count", "<i8")])
_WORD_RESPONSE = np.dtype([("id", "<u4"), ("count", "<i8")])
_BIGRAM_RESPONSE = np.dtype([("count", "<i8")])
_CONTEXT_RESPONSE = np.dtype([("total", "<i8"), ("backoff", "<f8")])
_TABLES = {"words": _WORD, "bigrams": _BIGRAM, "contexts": _CONTEXT}
_CODE = np.dtype("<u4")
_END_HASH, _UNKNOWN_ID = 0, 0
# Blocks are dictionary-encoded: `words` holds the distinct words, `codes` one index per token.
_BLOCK_SCHEMA = (
    "sender long, doc_ids array<long>, trained array<boolean>, lengths array<long>, "
    "codes binary, words binary"
)
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def good_turing_discounts(count_frequencies: list[int]) -> np.ndarray:
    """Compute Katz discounts for counts 0 to `MAX_DISCOUNTED_COUNT` + 1 from a count histogram.

    Sparse counts can give factors outside (0, 1]. In that case the cutoff is lowered until all
    factors are valid, falling back to no discounting.
    """
    n = np.array(count_frequencies, float)
    discounts = np.ones(MAX_DISCOUNTED_COUNT + 2)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if n[counts].all() and (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1:
            adjusted_counts = (counts + 1) * n[counts + 1] / n[counts]
            factors = (adjusted_counts / counts - correction) / (1 - correction)
            if np.all((factors > 0) & (factors <= 1)):
                discounts[counts] = factors
                break
    return discounts


@dataclass(frozen=True)
class Smoothing:
    """Smoothing statistics for one n-gram order: `total` and `distinct` counts, and discounts."""

    total: int
    distinct: int
    discounts: Sequence[float]
    freed: float

    @classmethod
    def of(cls, table: ShardedTable) -> Self:
        """Compute smoothing statistics from the counts of all entries in `table`."""
        dtype = table.kind
        num_bins = MAX_DISCOUNTED_COUNT + 2

        def compute_count_stats(batches: Batches) -> Batches:
            for packed in _iter_column_values(batches, "entries"):
                counts = unpack(packed, dtype)["count"]
                stats = [
                    counts.sum(),
                    len(counts),
                    *np.bincount(counts[counts < num_bins]),
                ]
                yield pa.record_batch({"figure": np.arange(len(stats)), "value": stats})

        stats_df = map_batches(
            table.rows, compute_count_stats, "figure long, value long"
        )
        sums = dict(stats_df.groupBy("figure").sum("value").collect())
        total, distinct, *frequencies = (
            sums.get(index, 0) for index in range(2 + num_bins)
        )
        discounts = good_turing_discounts(frequencies)
        return cls(
            total,
            distinct,
            discounts,
            (1 - discounts) * np.arange(num_bins) @ frequencies,
        )

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Multiply each count by its discount factor."""
        return counts * np.take(self.discounts, counts, mode="clip")

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unconditional probabilities. A count of 0 gets the entire unseen mass."""
        unseen_count, total = (
            (self.freed, self.total) if self.freed else (1, self.total + 1)
        )
        return np.where(counts > 0, self.discounted(counts), unseen_count) / total


class _Block:
    """An unpacked `_BLOCK_SCHEMA` row with ascending word ids and their training counts."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.sender = row["sender"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.trained = row["trained"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.codes = unpack(row["codes"][0].as_py(), _CODE).astype(np.int64)
        words = unpack(row["words"][0].as_py(), _KNOWN_WORD)
        self.ids = words["key"].copy()
        self.counts = words["count"].copy()

    def pairs(self) -> np.ndarray:
        """Pack the previous and current code of each token into one 64-bit integer."""
        return np.roll(self.codes, 1) << 32 | self.codes

    def known(self, pairs: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose words are both in the vocabulary."""
        contexts, words = _unpack_pairs(pairs)
        return np.flatnonzero((self.counts[contexts] > 0) & (self.counts[words] > 0))

    def placed(
        self, pairs: np.ndarray, num_shards: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's key and shard, salting frequent contexts across more shards."""
        contexts, words = _unpack_pairs(pairs)
        keys = self.ids[contexts] << 32 | self.ids[words]
        num_salts = (1 + 16 * self.counts // TOKENS_PER_SHARD).astype(np.uint64)
        return (
            keys,
            (
                _assign_shards(self.ids, num_shards)[contexts]
                + mix64(keys) % num_salts[contexts]
            )
            % num_shards,
        )


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return mix64(keys) % np.uint64(num_shards)


def _iter_column_values(batches: Batches, column: str) -> Iterator[bytes]:
    return (value.as_py() for batch in batches for value in batch[column])


def _iter_rows(batches: Batches) -> Batches:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _repeat_per_token(flags: pa.Array, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(flags.to_numpy(zero_copy_only=False), lengths)


def _split_into_blocks(batches: Batches) -> Batches:
    for block_index, block in enumerate(iter_blocks(batches, "text", BLOCK_BYTES)):
        hashes, lengths = [], []
        for chunk in iter_blocks([block], "text"):
            words = Words(pc.ascii_lower(chunk["text"].cast(pa.string(), safe=False)))
            hashes.append(np.insert(words.hashes, words.first[1:], _END_HASH))
            lengths.append(np.diff(words.first) + 1)
        (codes, keys), lengths = pd.factorize(
            np.concatenate(hashes), sort=True
        ), np.hstack(lengths)
        counts = np.bincount(
            codes[_repeat_per_token(block["trained"], lengths)], minlength=len(keys)
        )
        arrays = {
            "doc_ids": block["doc_id"],
            "trained": block["trained"],
            "lengths": lengths,
        }
        yield pa.record_batch(
            {"sender": [TaskContext.get().partitionId() << 32 | block_index]}
            | {
                name: pa.ListArray.from_arrays([0, len(block)], arrays[name])
                for name in arrays
            }
            | {"codes": [pack(codes.astype(_CODE))]}
            | {"words": [pack(make_records(_WORD, key=keys, count=counts))]}
        )


@contextmanager
def _build_hashed_blocks(docs: DataFrame, is_training: Column) -> Iterator[DataFrame]:
    """Yield a DataFrame of blocks holding word hashes and their per-block training counts."""
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        to_utf8_bytes("text").alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("trained"),
    )
    with temporary_folder(docs.sparkSession, "words") as temp_dir:
        yield checkpoint_rows(
            map_batches(input_df, _split_into_blocks, _BLOCK_SCHEMA), temp_dir
        )


def _build_word_table(hashed_df: DataFrame) -> ShardedTable:
    num_tokens = (
        hashed_df.select(F.explode("lengths").alias("length"))
        .agg(F.sum("length"))
        .first()[0]
    )
    num_shards = max(
        get_shuffle_partitions(hashed_df), ceil((num_tokens or 0) / TOKENS_PER_SHARD)
    )

    def emit_word_counts(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            words = unpack(row["words"][0].as_py(), _WORD)
            words = words.compress(words["count"] > 0)
            yield build_shard_messages(
                row["sender"][0].as_py(),
                words,
                _assign_shards(words["key"], num_shards),
            )

    def assign_word_ids(shard: int, words: np.ndarray) -> None:
        """Interleave ids across shards by descending frequency, so common words get small ids."""
        if len(words) * num_shards >= 1 << 32:
            raise OverflowError("the vocabulary has outgrown 32-bit word ids")
        by_count = np.argsort(-words["count"], kind="stable")
        words["id"][by_count] = (
            _UNKNOWN_ID + 1 + shard + num_shards * np.arange(len(words))
        )

    messages = map_batches(
        hashed_df.select("sender", "words"), emit_word_counts, MESSAGE_SCHEMA
    )
    return ShardedTable.from_sums(
        messages, num_shards, _WORD, ["count"], assign_word_ids
    )


def _with_word_ids(hashed_df: DataFrame, word_table: ShardedTable) -> DataFrame:
    num_shards = word_table.shards

    def build_word_requests(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            keys = unpack(row["words"][0].as_py(), _WORD)["key"]
            requests = make_records(ShardedTable.KEY, key=keys)
            yield build_shard_messages(
                row["sender"][0].as_py(), requests, _assign_shards(keys, num_shards)
            )

    def reencode_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        keys = unpack(row["words"][0].as_py(), _WORD)["key"]
        entries = restore_request_order(
            responses, _assign_shards(keys, num_shards), _WORD_RESPONSE
        )
        ids, first_indices, new_codes = np.unique(
            entries["id"], return_index=True, return_inverse=True
        )
        codes = new_codes.astype(_CODE)[unpack(row["codes"][0].as_py(), _CODE)]
        words = make_records(
            _KNOWN_WORD, key=ids, count=entries["count"][first_indices]
        )
        metadata = row.drop_columns(["codes", "words"])
        return metadata.append_column("codes", [[pack(codes)]]).append_column(
            "words", [[pack(words)]]
        )

    requests = map_batches(
        hashed_df.select("sender", "words"), build_word_requests, MESSAGE_SCHEMA
    )
    responses = word_table.look_up(requests, _WORD_RESPONSE).groupBy("sender")
    return checkpoint_rows(
        hashed_df.groupBy("sender")
        .cogroup(responses)
        .applyInArrow(reencode_block, _BLOCK_SCHEMA)
    )


def _build_bigram_table(encoded_df: DataFrame, num_shards: int) -> ShardedTable:
    def emit_bigram_counts(batches: Batches) -> Batches:
        for block in map(_Block, _iter_rows(batches)):
            training_pairs = block.pairs()[
                _repeat_per_token(block.trained, block.lengths)
            ]
            pairs, counts = np.unique(training_pairs, return_counts=True)
            (keys, shard_ids), word_counts = (
                block.placed(pairs, num_shards),
                block.counts[_unpack_pairs(pairs)[1]],
            )
            bigrams = make_records(
                _BIGRAM, key=keys, count=counts, word_count=word_counts
            )
            yield build_shard_messages(block.sender, bigrams, shard_ids)

    messages = map_batches(encoded_df, emit_bigram_counts, MESSAGE_SCHEMA)
    return ShardedTable.from_sums(messages, num_shards, _BIGRAM, ["count"])


def _build_context_table(
    bigrams: ShardedTable, unigram: Smoothing, bigram: Smoothing
) -> ShardedTable:
    num_shards = bigrams.shards

    def emit_context_sums(batches: Batches) -> Batches:
        """Sum each context's count, discounted mass and unigram probabilities of its next words."""
        for row in _iter_rows(batches):
            entries = unpack(row["entries"][0].as_py(), _BIGRAM)
            contexts = entries["key"] >> 32
            counts = entries["count"]
            starts = find_run_offsets(contexts)[:-1]
            sums = make_records(
                _CONTEXT,
                key=contexts[starts],
                total=np.add.reduceat(counts, starts),
                backoff=np.add.reduceat(counts - bigram.discounted(counts), starts),
                covered=np.add.reduceat(
                    unigram.probabilities(entries["word_count"]), starts
                ),
            )
            yield build_shard_messages(
                row["shard"][0].as_py(), sums, _assign_shards(sums["key"], num_shards)
            )

    def compute_backoff_weights(shard: int, contexts: np.ndarray) -> None:
        is_undiscounted = contexts["backoff"] == 0
        contexts["total"] += is_undiscounted
        reserved_mass = (contexts["backoff"] + is_undiscounted) / contexts["total"]
        contexts["backoff"], contexts["covered"] = (
            reserved_mass / (1 - contexts["covered"]),
            0,
        )

    messages = map_batches(bigrams.rows, emit_context_sums, MESSAGE_SCHEMA)
    sum_fields = ["total", "backoff", "covered"]
    return ShardedTable.from_sums(
        messages, num_shards, _CONTEXT, sum_fields, compute_backoff_weights
    )


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model. Unless saved, its tables last until the application ends."""

    words: ShardedTable
    bigrams: ShardedTable
    contexts: ShardedTable
    unigram: Smoothing
    bigram: Smoothing

    @classmethod
    def fit_and_score(
        cls, docs: DataFrame, is_training: Column
    ) -> tuple[Self, DataFrame]:
        """Fit on rows where `is_training` is true, and return the model and scores for all rows.

        Duplicate rows are counted each time. With no training text, every token maps to the unknown
        token and has probability 1. The input is scanned once, and scores are evaluated lazily.
        """
        with _build_hashed_blocks(docs, is_training) as hashed_df:
            words = _build_word_table(hashed_df)
            encoded_df = _with_word_ids(hashed_df, words)
        bigrams = _build_bigram_table(encoded_df, words.shards)
        unigram = Smoothing.of(words)
        bigram = Smoothing.of(bigrams)
        model = cls(
            words,
            bigrams,
            _build_context_table(bigrams, unigram, bigram),
            unigram,
            bigram,
        )
        return model, model._score(encoded_df)

    def save(self, path: str) -> None:
        """Write the three tables as Parquet, then the model metadata as JSON."""
        for name in _TABLES:
            getattr(self, name).rows.write.parquet(f"{path}/{name}")
        orders = [asdict(self.unigram), asdict(self.bigram)]
        metadata = json.dumps(
            {"shards": self.words.shards, "orders": orders}, default=list
        )
        write_bytes(
            self.words.rows.sparkSession, f"{path}/model.json", metadata.encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from `path`."""
        metadata = json.loads(read_bytes(spark, f"{path}/model.json"))
        tables = [
            ShardedTable(
                spark.read.parquet(f"{path}/{name}"), metadata["shards"], dtype
            )
            for name, dtype in _TABLES.items()
        ]
        return cls(*tables, *(Smoothing(**order) for order in metadata["orders"]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every input row, regardless of id. Null or empty text is just the end token.

        The output columns are `doc_id`, `trained` (whether the row was used for training),
        `n_tokens`, `n_known` (tokens seen in training), `score` (the text's log10 probability) and
        `base_score` (a baseline from a unigram model with add-one smoothing).
        """
        with _build_hashed_blocks(docs, F.lit(False)) as hashed_df:
            return self._score(_with_word_ids(hashed_df, self.words))

    def _score(self, encoded_df: DataFrame) -> DataFrame:
        num_shards = self.words.shards
        unigram = self.unigram
        bigram = self.bigram

        def build_bigram_requests(batches: Batches) -> Batches:
            for block in map(_Block, _iter_rows(batches)):
                pairs, _ = np.unique(block.pairs(), return_counts=True)
                keys, shard_ids = block.placed(pairs[block.known(pairs)], num_shards)
                yield build_shard_messages(
                    block.sender, make_records(ShardedTable.KEY, key=keys), shard_ids
                )

        def build_context_requests(batches: Batches) -> Batches:
            for row in _iter_rows(batches):
                ids = unpack(row["words"][0].as_py(), _KNOWN_WORD)["key"]
                requests = make_records(ShardedTable.KEY, key=ids)
                yield build_shard_messages(
                    row["sender"][0].as_py(), requests, _assign_shards(ids, num_shards)
                )

        def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = _Block(row)
            is_bigram = pc.field("of_bigrams")
            pairs, token_to_pair = np.unique(block.pairs(), return_inverse=True)
            known_indices = block.known(pairs)
            counts = np.zeros(len(pairs), np.int64)
            bigram_shards = block.placed(pairs[known_indices], num_shards)[1]
            context_shards = _assign_shards(block.ids, num_shards)
            bigram_entries = restore_request_order(
                responses.filter(is_bigram), bigram_shards, _BIGRAM_RESPONSE
            )
            counts[known_indices] = bigram_entries["count"]
            contexts = restore_request_order(
                responses.filter(~is_bigram), context_shards, _CONTEXT_RESPONSE
            )
            contexts[block.ids == _UNKNOWN_ID] = (1, 1.0)
            context_codes, word_codes = _unpack_pairs(pairs)

            def compute_probs(order: int) -> np.ndarray:
                if order == 1:
                    return unigram.probabilities(block.counts)[word_codes]
                bigram_probs = (
                    bigram.discounted(counts) / contexts["total"][context_codes]
                )
                backoff_probs = contexts["backoff"][context_codes] * compute_probs(
                    order - 1
                )
                return np.where(counts > 0, bigram_probs, backoff_probs)

            add_one_probs = (block.counts + 1) / (unigram.total + unigram.distinct + 1)
            starts = lengths_to_offsets(block.lengths)[:-1]
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "trained": block.trained,
                    "n_tokens": block.lengths,
                    "n_known": np.add.reduceat(
                        np.sign(block.counts)[block.codes], starts
                    ),
                    "base_score": np.add.reduceat(
                        np.log10(add_one_probs)[block.codes], starts
                    ),
                    "score": np.add.reduceat(
                        np.log10(compute_probs(2))[token_to_pair], starts
                    ),
                }
            )

        bigram_requests = map_batches(encoded_df, build_bigram_requests, MESSAGE_SCHEMA)
        context_requests = map_batches(
            encoded_df.select("sender", "words"), build_context_requests, MESSAGE_SCHEMA
        )
        counts_df = self.bigrams.look_up(bigram_requests, _BIGRAM_RESPONSE)
        weights_df = self.contexts.look_up(context_requests, _CONTEXT_RESPONSE)
        tagged_counts_df = counts_df.withColumn("of_bigrams", F.lit(True))
        responses = tagged_counts_df.union(
            weights_df.withColumn("of_bigrams", F.lit(False))
        )
        by_block = encoded_df.groupBy("sender").cogroup(responses.groupBy("sender"))
        return by_block.applyInArrow(score_block, _SCORE_SCHEMA)
