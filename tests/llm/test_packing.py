"""Test best-fit packing against a linear scan and check that each token is packed exactly once."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm import queries
from cabstand.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_prose, table
from tests.llm.token_ids import document_ids

TOKENIZER = "byte_bpe_50k.json"
ROWS = EDGE_CASE_ROWS + [(i, generate_prose(i, i)) for i in range(1, 90)]


def expected_pieces(rows, window):
    for doc_id, text in rows:
        ids = document_ids(TOKENIZER, text)
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids), ids[start : start + window].tobytes()


def sequence_lengths(pieces, window) -> dict[int, int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= window
    return lengths


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=60), st.integers(32, 40))
def test_best_fit_decreasing_matches_linear_scan(lengths, window):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= window]
        if candidates:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), window)
    assert sorted(np.bincount(bin_ids, lengths)) == sorted(bin_loads)


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark):
    first, second = (
        pack_documents(
            table(spark, ROWS, num_partitions), queries.load_packing_encoder(), 128, 20
        ).collect()
        for num_partitions in (1, 5)
    )
    assert to_multiset(
        (p.doc_id, p.start, p.doc_tokens, p.ids) for p in first
    ) == to_multiset(expected_pieces(ROWS, 128))
    sequence_lengths(first, 128)
    assert to_multiset(first) == to_multiset(second)


def test_pool_of_duplicate_rows_is_packed_in_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    docs_df = table(spark, [(7, "one two three")] * 200)
    pieces = pack_documents(docs_df, queries.load_packing_encoder(), 16, 8).collect()
    assert list(sequence_lengths(pieces, 16).values()) == [16] * 50


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def pack_and_assemble(*texts):
        pieces_df = pack_documents(
            table(spark, enumerate(texts)), queries.load_packing_encoder(), 16
        )
        rows = assemble_sequences(pieces_df, pad_id=9, window=16).collect()
        return [
            (row.piece_offsets, list(np.frombuffer(row.ids, "<u4"))) for row in rows
        ]

    four_tokens, two_tokens = (
        list(document_ids(TOKENIZER, text)) for text in ("one two three", "one")
    )
    assert pack_and_assemble("one two three") == [([0], four_tokens)]
    assert pack_and_assemble("one", "one two three") == [
        ([0, 4], four_tokens + two_tokens + [9] * 10)
    ]
    assert pack_and_assemble() == []


def test_sample_documents_pack_with_low_padding_overhead(
    spark, sample_dir, sample_rows
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert to_multiset(
        (p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces
    ) == to_multiset(
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(sample_rows, 2048)
    )
    lengths = sequence_lengths(pieces, 2048)
    assert sum(lengths.values()) / (2048 * len(lengths)) > 0.985
