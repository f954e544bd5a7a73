"""Text tokenization with a cache that avoids re-encoding repeated words.

Each text's token ids are packed into one binary value of little-endian unsigned 32-bit integers,
which Spark can hash, slice and store without processing individual ids.
"""

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cabstand.llm.arrays import binary_array, flatten, lengths_to_offsets
from cabstand.llm.runtime import iter_block_slices

ID_TYPE = np.dtype("<u4")
# Looking up a block's pieces scans the whole cache, so blocks are larger here than elsewhere.
ENCODING_BLOCK_BYTES = 8 << 20
CACHED_PIECES = 1_000_000
MAX_CACHE_BYTES = 16 << 20
_BYTES_PER_CALL = 1 << 16

# Tokenizer steps that never cross a `find_piece_offsets` boundary, with their required settings.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

EncodeStrings = Callable[[list[str]], Sequence[Sequence[int]]]
EncodeTexts = Callable[[pa.Array], pa.Array]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split UTF-8 texts into word-like pieces without splitting a pre-token.

    Texts are split before a space or line feed that follows a visible character, and before a comma
    or period that follows an ASCII letter.
    """
    is_visible = data > 0x20
    # All non-ASCII whitespace has lead byte C2, E1, E2 or E3. Never split after such characters.
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def encode_each(encode: EncodeStrings, texts: pa.Array) -> pa.Array:
    """Tokenize each text with a string encoder. Invalid UTF-8 is replaced with U+FFFD."""
    encoded = [pa.array([], pa.binary())]
    for block_slice in iter_block_slices(flatten(texts)[1], _BYTES_PER_CALL):
        id_lists = encode(
            [text.decode(errors="replace") for text in texts[block_slice].to_pylist()]
        )
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        encoded.append(
            binary_array(
                ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
            )
        )
    return pa.concat_arrays(encoded)


class PieceCache:
    """Encodes texts piece by piece, keeping each piece's token ids in a bounded cache.

    When full, the cache evicts its newer half, because frequent words tend to be seen first.
    """

    def __init__(self, encode: EncodeStrings):
        self._encode = encode
        self._pieces = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten(texts)
        if not len(data):
            return binary_array(data, offsets)
        piece_offsets = find_piece_offsets(data, offsets)
        # Dictionary indices are assigned in order of appearance, so cached pieces keep theirs.
        all_pieces = pa.chunked_array([self._pieces, binary_array(data, piece_offsets)])
        dict_encoded = pc.dictionary_encode(all_pieces).chunks[-1]
        new_ids = encode_each(
            self._encode, dict_encoded.dictionary[len(self._pieces) :]
        )
        piece_ids = pa.concat_arrays([self._ids, new_ids])
        self._remember(dict_encoded.dictionary, piece_ids)
        ids, id_offsets = flatten(piece_ids.take(dict_encoded.indices))
        return binary_array(ids, id_offsets[np.searchsorted(piece_offsets, offsets)])

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        offsets = flatten(pieces)[1]
        cache_size = len(pieces)
        if cache_size > CACHED_PIECES or offsets[-1] > MAX_CACHE_BYTES:
            cache_size = min(
                CACHED_PIECES // 2, np.searchsorted(offsets, MAX_CACHE_BYTES // 2) - 1
            )
        self._pieces, self._ids = pieces[:cache_size], ids[:cache_size]


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = normalizer.get("normalizers", [normalizer]) + pre_tokenizer.get(
        "pretokenizers", [pre_tokenizer]
    )

    def matches_any(step: dict, specs: Sequence[dict]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps)
        and all(token["special"] for token in config["added_tokens"])
    )


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> EncodeTexts:
    """Build an encoder backed by the `tokenizers` library from a tokenizer's JSON definition.

    No special tokens are added, and any in the input are encoded as ordinary text. Tokenizers not
    known to split at word boundaries fall back to encoding whole texts, several times more slowly.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    if _supports_piecewise_encoding(tokenizer):
        return PieceCache(encode)
    return lambda texts: encode_each(encode, texts)


class DocumentEncoder:
    """Tokenizes documents and appends an end-of-document token to each.

    The `tokenizers` file is read on construction, so executors don't need access to it.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        with open(tokenizer_file, encoding="utf-8") as file:
            self._definition = file.read()
        self._end_id = end_id

    def largest_id(self) -> int:
        """Return the largest token id that an encoded document can contain."""
        return max(
            self._end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text offsets."""
        data, offsets = flatten(library_encoder(self._definition)(texts))
        offsets //= ID_TYPE.itemsize
        ids = np.insert(data.view(ID_TYPE), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))
