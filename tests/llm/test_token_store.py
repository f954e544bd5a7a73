"""Test the token store's file layout, perfect hash index and read paths."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from cabstand.llm import queries
from cabstand.llm.perfect_hash import PerfectHash
from cabstand.llm.token_store import TokenStore
from cabstand.llm.tokenizing import DocumentEncoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_prose, table
from tests.llm.token_ids import document_ids

TOKENIZER = "word_bpe_49k.json"
ROWS = EDGE_CASE_ROWS + [(i, generate_prose(i, i)) for i in range(1, 60)]


def write(spark, rows, store_dir, end_id=1) -> TokenStore:
    encoder = DocumentEncoder(tokenizer_path(TOKENIZER), end_id)
    TokenStore.write(table(spark, rows), str(store_dir), encoder)
    return TokenStore.open(str(store_dir))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> TokenStore:
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        return write(spark, ROWS, tmp_path_factory.mktemp("tokens"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    serialized = PerfectHash.build(keys).to_bytes()
    perfect_hash, trailing_bytes = PerfectHash.from_bytes(serialized + b"rest")
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert trailing_bytes == b"rest" and 8 * len(serialized) <= 3.5 * size + 1024


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_shards_contain_exactly_the_input_rows_in_doc_id_order(spark, store):
    rows = sorted(store.read(spark).collect(), key=lambda row: row.start)
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(
        (doc_id, document_ids(TOKENIZER, text).tobytes()) for doc_id, text in ROWS
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    assert len(store.shard_files) > 1
    shard_bytes = b"".join(
        Path(store.folder, name).read_bytes() for name in store.shard_files
    )
    assert np.frombuffer(shard_bytes, "<u2").astype("<u4").tobytes() == b"".join(
        r.ids for r in rows
    )


def test_lookup_returns_only_stored_keys(spark, store):
    assert list(store.get(17)) == list(document_ids(TOKENIZER, generate_prose(17, 17)))
    assert [store.get(1005, occurrence) is not None for occurrence in range(4)] == [
        True,
        True,
        True,
        False,
    ]
    assert store.get(None, 1) is not None
    assert all(store.get(missing_id) is None for missing_id in range(2_000, 2_300))
    keys_df = spark.range(50, 900).union(spark.range(50, 55)).toDF("doc_id")
    assert sorted(row.doc_id for row in store.fetch(keys_df).collect()) == list(
        range(50, 60)
    )


def test_read_ignores_orphan_files_from_failed_tasks(spark, store):
    expected = to_multiset(store.read(spark))
    # Simulate orphan files from a task attempt that failed mid-write.
    for name in ("shards/00000000-lost.ids", "index/00000000-lost.mph"):
        Path(store.folder, name).write_bytes(b"\xff" * 7)
    assert to_multiset(TokenStore.open(store.folder).read(spark)) == expected


def test_write_fails_if_store_exists(spark, store):
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark, ROWS[:1], store.folder)


def test_store_handles_token_ids_above_uint16_and_empty_tables(spark, tmp_path):
    assert (
        write(spark, [(1, "a")], tmp_path / "wide", end_id=70_000).get(1)[-1] == 70_000
    )
    empty_store = write(spark, [], tmp_path / "empty")
    assert empty_store.read(spark).count() == 0 and empty_store.get(1) is None


def test_sample_document_offsets_and_checksums_match_reference(
    spark, sample_dir, sample_rows
):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = document_ids(TOKENIZER, text)
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_multiset(queries.stored_token_ids(spark, sample_dir)) == to_multiset(
        expected
    )
