"""Minimal perfect hashing with multi-level bit arrays (BBHash; Limasset et al., 2017).

At each level, a key that hashes without a collision sets its bit, and colliding keys move to the next level.
A key's slot is the rank of its bit, i.e. the number of set bits before it. This takes about 3.3 bits per key,
and a lookup visits 1.6 levels on average, regardless of the number of keys.
"""

import numpy as np

from daybook.llm.arrays import counts_to_offsets, mix64

BITS_PER_KEY = 2


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each row of two 64-bit integers to 64 bits. Different seeds give independent hashes."""
    first, second = keys.view(np.uint64).T
    return mix64(mix64(first + mix64(np.array([seed], np.uint64))) + second)


class PerfectHash:
    """Maps the n keys it was built from to unique slots in 0 .. n - 1, without storing the keys."""

    def __init__(self, words_per_level: np.ndarray, words: np.ndarray):
        self._level_words = words_per_level
        self._words = words
        self._ranks = counts_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct keys, given as rows of two 64-bit integers."""
        levels = []
        while len(keys):
            num_bits = 64 * (BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _positions(keys, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            if not is_unique.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
            levels.append(np.packbits(is_unique, bitorder="little").tobytes())
            keys = keys[~is_unique[positions]]
        return cls(
            np.array([len(level) // 8 for level in levels], "<i8"),
            np.frombuffer(b"".join(levels), "<u8"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``."""
        values = np.frombuffer(data, "<i8")
        return cls(values[1 : 1 + values[0]], values[1 + values[0] :].view("<u8"))

    def to_bytes(self) -> bytes:
        """Serialize the level count, each level's 64-bit word count and the bit arrays, all little-endian."""
        return (
            len(self._level_words).to_bytes(8, "little")
            + self._level_words.tobytes()
            + self._words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. Unknown keys get -1 or an arbitrary slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (offset, count) in enumerate(
            zip(counts_to_offsets(self._level_words), self._level_words)
        ):
            if not len(pending):
                break
            word_idx, bit_idx = np.divmod(
                64 * offset + _positions(keys[pending], level, 64 * int(count)), 64
            )
            prefix_bits = self._words[word_idx] << (63 - bit_idx).view(np.uint64)
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self._ranks[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
        return slots


def _positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (hash_keys(keys, level + 1) % num_bits).view(np.int64)
