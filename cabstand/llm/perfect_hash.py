"""A minimal perfect hash function that maps n known keys to slots 0 to n - 1 in 3.3 bits per key.

Each level is a bit array with two bits per key. A key that hashes to a bit without a collision sets
that bit; colliding keys are retried on the next level. A key's slot is the rank of its bit, i.e.
the number of set bits before it (Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets", 2017).
"""

from typing import Self

import numpy as np

from cabstand.llm.arrays import mix64, lengths_to_offsets

# Each level resolves about 60% of the remaining keys, so only duplicate keys can reach this limit.
_MAX_LEVELS = 64


def _hash_to_bit_positions(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    hashes = mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
    return (hashes % np.uint64(64 * words)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash over 128-bit keys, each given as a row of two unsigned integers."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self._level_words = level_words
        self._words = words
        self._bits_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function. Keys must be distinct."""
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("a perfect hash needs distinct keys")
            num_words = len(keys) // 32 + 1
            bits = _hash_to_bit_positions(keys, len(levels), num_words)
            has_one_key = np.bincount(bits, minlength=64 * num_words) == 1
            levels.append(np.packbits(has_one_key, bitorder="little").view("<u8"))
            keys = keys[~has_one_key[bits]]
        sizes = np.array([len(level) for level in levels], "<u8")
        return cls(sizes, np.concatenate([np.zeros(0, "<u8"), *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            bits = _hash_to_bit_positions(keys[pending], level, num_words)
            word = word_offset + (bits >> 6)
            mask = np.uint64(1) << (bits & 63).astype(np.uint64)
            found = self._words[word] & mask != 0
            rank = self._bits_before[word] + np.bitwise_count(
                self._words[word] & (mask - 1)
            )
            slots[pending[found]] = rank[found]
            pending = pending[~found]
            word_offset = word_offset + num_words
        return slots

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: level count, level sizes, then bit arrays."""
        header = len(self._level_words).to_bytes(8, "little")
        return header + self._level_words.tobytes() + self._words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[Self, bytes]:
        """Deserialize an instance from the start of `data`; return it and the remaining bytes."""
        num_levels = int.from_bytes(data[:8], "little")
        sizes = np.frombuffer(data, "<u8", num_levels, 8)
        words = np.frombuffer(data, "<u8", int(sizes.sum()), 8 + sizes.nbytes)
        return cls(sizes, words), data[8 + sizes.nbytes + words.nbytes :]
