"""Convert texts to sparse TF-IDF vectors of hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from facetry.llm.arrays import as_binary, sizes_to_offsets, find_runs

FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NGramCounts:
    """Per-text counts of the character n-grams within each word, for n from 1 to 3.

    Words consist of Unicode letters and marks, lowercased and padded with a boundary symbol at each
    end. Digits, punctuation and symbols act only as separators.
    """

    def __init__(self, texts: pa.Array):
        padded = [
            f" {text.decode(errors='replace')} "
            for text in as_binary(texts).to_pylist()
        ]
        sizes = np.array([len(text) for text in padded])
        symbols, is_letter = _normalize_code_points(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        )
        self.letters = np.add.reduceat(
            is_letter, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )

        key_offsets = np.arange(len(padded) + 1) << FEATURE_BITS
        key_offsets = key_offsets.astype(np.min_scalar_type(key_offsets[-1]))
        key_prefixes = np.repeat(key_offsets[:-1], sizes)
        in_word = symbols != 0
        hashes = np.ones(len(symbols) + 1, np.uint32)
        keys = []
        for shift, is_valid in enumerate(
            [in_word, in_word[:-1] | in_word[1:], in_word[1:-1]]
        ):
            hashes = ((hashes ^ hashes >> 15)[:-1] + symbols[shift:]) * _HASH_MULTIPLIER
            features = hashes >> (32 - FEATURE_BITS)
            keys.append((key_prefixes[: len(hashes)] | features).compress(is_valid))
        keys = np.sort(np.concatenate(keys))
        run_starts, self._counts = find_runs(keys)
        keys = keys[run_starts]
        self.features = (keys & (NUM_FEATURES - 1)).astype(np.int32)
        self._bounds = np.searchsorted(keys, key_offsets)

    def vectors(self, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's feature indices and L2-normalised weights, using sublinear TF."""
        weights = (1 + np.log(self._counts.astype(np.float32))) * idf[self.features]
        for start, stop in pairwise(self._bounds.tolist()):
            text_weights = weights[start:stop]
            yield self.features[start:stop], text_weights / np.sqrt(
                text_weights @ text_weights
            )


def _normalize_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points (0 for non-word characters) and a mask of the letters."""
    counts = np.bincount(code_points)
    lowercased = np.zeros(len(counts), np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code_point))[0]
        lowercased[code_point] = (
            ord(chr(code_point).lower()[0]) if category in "LM" else 0
        )
        is_letter[code_point] = category == "L"
    return lowercased.take(code_points), is_letter.take(code_points)
