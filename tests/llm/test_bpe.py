"""Test byte-pair encoding against tiktoken and the piece cache against uncached encoding."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabstand.llm import queries, tokenizing
from cabstand.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    BytePairEncoder,
    RankQueue,
    parse_ranks,
)
from cabstand.llm.tokenizing import PieceCache, library_encoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_prose, table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Edge cases for split boundaries: whitespace variants, contractions, combining marks, punctuation.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x7f\x85\xa0\u1680\u180e\u2003\u2028\u3000.,'!1aZéΣİ漢か\u0301🙂"
]
FRAGMENTS += ["'s", "'ll", "the", "  ", "...", "<|endoftext|>"]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_texts(encode, texts: list[str]) -> list[bytes]:
    return encode(pa.array([text.encode() for text in texts], pa.binary())).to_pylist()


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(Path(tokenizer_path(RANK_FILE)).read_bytes())


@pytest.fixture(scope="module")
def expected(ranks):
    kwargs = {
        "pat_str": SPLIT_PATTERN.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **kwargs).encode_ordinary


@settings(deadline=None, max_examples=30, database=None)
@given(st.lists(st.tuples(st.integers(0, 9_999), st.integers(0, 5))))
def test_rank_queue_pops_by_rank_then_position(entries):
    queue = RankQueue(10_000)
    for entry in entries:
        queue.push(*entry)
    assert [queue.pop() for _ in entries] == sorted(entries)
    assert not queue.occupied


def test_merge_can_create_lower_rank_pair():
    encoder = BytePairEncoder({b"a": 0, b"b": 1, b"aba": 2, b"ab": 3})
    assert encoder.merge(b"ababb") == [2, 1, 1]


def test_long_pre_tokens_match_tiktoken(ranks, expected):
    letters = "".join(random.Random(2).choices("abcdeé", k=60_000))
    for text in (letters, "a" * 60_001, " " * 9_999, "=-" * 9_000):
        assert BytePairEncoder(ranks).encode(text) == expected(text)


def test_small_piece_cache_matches_full_text_encoding(ranks, expected, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_PIECES", 500)
    encoder = BytePairEncoder(ranks)
    cache = PieceCache(lambda pieces: list(map(encoder.encode, pieces)))
    for texts in (
        generate_edge_case_texts(9_000),
        [""],
        [generate_prose(900, 1)],
        generate_edge_case_texts(300),
        [],
    ):
        assert encode_texts(cache, texts) == [
            as_bytes(expected(text)) for text in texts
        ]


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_library_encoder_caches_only_when_output_is_unchanged(name, prefix_space):
    config = json.loads(Path(tokenizer_path(name)).read_text())
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    encode = library_encoder(json.dumps(config))
    tokenizer.encode_special_tokens = True
    texts = generate_edge_case_texts(9_000)
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encode_texts(encode, texts) == [
        as_bytes(encoding.ids) for encoding in encodings
    ]
    assert isinstance(encode, PieceCache) != prefix_space


def test_codec_round_trips_edge_case_rows(spark, expected):
    codec = BytePairCodec(tokenizer_path(RANK_FILE))
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(
        codec.decode(codec.encode(table(spark, EDGE_CASE_ROWS)))
    ) == to_multiset(
        (doc_id, as_bytes(expected(text)), text.encode()) for doc_id, text in texts
    )
    assert codec.round_trip(table(spark, [])).count() == 0


def test_sample_document_digests_match_reference(
    spark, sample_dir, sample_rows, expected
):
    def compute_digests(text):
        ids = expected(text)
        return len(ids), *(
            hashlib.sha256(x).hexdigest() for x in (as_bytes(ids), text.encode())
        )

    expected_rows = to_multiset(
        (doc_id, *compute_digests(text)) for doc_id, text in sample_rows
    )
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == expected_rows
