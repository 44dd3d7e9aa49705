"""A minimal perfect hash of 64-bit keys (Limasset et al., SEA 2017), in about 3.3 bits per key.

Keys are hashed into a bitmap. Keys without a collision set their bit, and colliding keys move to
the next level's smaller bitmap. A key's slot is its bit's rank: the number of set bits before it.
"""

from typing import NamedTuple, Self

import numpy as np

from facetry.llm.arrays import sizes_to_offsets, mix64

_BITS_PER_KEY = 2


def _places(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level)) % np.uint64(64 * num_words)).astype(
        np.int64
    )


class PerfectHash(NamedTuple):
    """The bitmaps of all levels in one array of 64-bit words, and the word count of each level."""

    bitmap: np.ndarray
    level_words: list[int]

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a hash function that maps n distinct keys onto the slots 0 to n - 1."""
        levels = []
        while len(keys):
            num_words = _BITS_PER_KEY * len(keys) // 64 + 1
            positions = _places(keys, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            [len(bits) for bits in levels],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        word_ranks = sizes_to_offsets(np.bitwise_count(self.bitmap))
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.level_words):
            word, bit = np.divmod(
                _places(keys[unresolved], level, num_words) + 64 * word_offset, 64
            )
            prefix_bits = self.bitmap[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[unresolved[is_set]] = (
                word_ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            unresolved = unresolved[~is_set]
            word_offset = word_offset + num_words
        return slots
