"""Byte-level BPE encoding and decoding with a ranked vocabulary, in one pass without a shuffle.

Texts are pre-tokenized into pieces with the vocabulary's pattern. The distinct pieces of a batch
are bucketed by length into padded matrices, one piece per row. In each iteration every row merges
its leftmost lowest-ranked pair, using a hash table for rank lookups. Finished rows are removed from
the matrix, and the others shift their remaining tokens left.
"""

import base64
import heapq
import os
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from facetry.errors import ConfigError
from facetry.functions.text import column
from facetry.llm.arrays import (
    as_binary,
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
    mix64,
    concat_ranges,
)
from facetry.llm.batches import annotate
from facetry.llm.columns import text_or_empty
from facetry.sources import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that the default vocabulary was trained with.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging a row is quadratic in its length. Longer pieces use an equivalent heap-based merge.
MAX_ROW_BYTES = 4096

_PADDING = -1
_NO_RANK = np.iinfo(np.int32).max


class _MergeRankTable:
    """An open-addressing hash table mapping a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self._mask = (2 << len(pairs).bit_length()) - 1
        self._keys = np.zeros(self._mask + 1, np.uint64)
        self._ranks = np.full(self._mask + 1, _NO_RANK, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            _, inserts = np.unique(slots, return_index=True)
            inserts = inserts[self._ranks[slots[inserts]] == _NO_RANK]
            self._keys[slots[inserts]], self._ranks[slots[inserts]] = (
                keys[inserts],
                merged[inserts],
            )
            keys, merged, slots = (
                np.delete(values, inserts) for values in (keys, merged, slots)
            )
            slots = (slots + 1) & self._mask

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.uint64) << 32 | right.astype(np.uint32)).ravel()
        return keys, (mix64(keys) & self._mask).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair, returning ``_NO_RANK`` for unknown pairs."""
        keys, slots = self._hashed(left, right)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            pending = pending[self._ranks[slots[pending]] != _NO_RANK]
            slots[pending] = (slots[pending] + 1) & self._mask
            pending = pending[self._keys[slots[pending]] != keys[pending]]
        return self._ranks[slots].reshape(left.shape)


class Vocabulary:
    """A byte-level BPE vocabulary and its pre-tokenization pattern. Ranks serve as token ids."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = DEFAULT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ConfigError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.size = max(tokens_by_rank) + 1
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self.size)), pa.large_binary()
        )
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _MergeRankTable(ranks)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str | None = None,
        pattern: str = DEFAULT_PATTERN,
    ) -> Self:
        """Load a vocabulary from a file with one base64 token and its rank per line.

        The path defaults to ``DEFAULT_RANKS_FILE`` in the ``TOKENIZER_DIR`` directory.
        """
        if path is None:
            if TOKENIZER_DIR_ENV_VAR not in os.environ:
                raise ConfigError(
                    f"give the path of a rank file, or set {TOKENIZER_DIR_ENV_VAR}"
                )
            path = f"file://{Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANKS_FILE).absolute()}"
        lines = [
            line.split() for line in files.read_text(spark, path).splitlines() if line
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces, text_offsets = [], [0]
        for text in as_binary(texts).to_pylist():
            pieces += self._pattern.findall(
                text.decode(errors="replace"), concurrent=False
            )
            text_offsets.append(len(pieces))
        dict_encoded = pa.array(pieces, pa.large_string()).dictionary_encode()
        tokens = self._encode_pieces(as_binary(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        return list_array(tokens.values, tokens.offsets.to_numpy()[text_offsets])

    def decoder(
        self, extra_tokens: Sequence[bytes] = ()
    ) -> Callable[[pa.ListArray], pa.Array]:
        """Return a function that decodes each id list to bytes, or null if any id is unknown.

        ``extra_tokens`` are assigned ids starting at ``size``.
        """
        extra_array = pa.array(extra_tokens, pa.binary())
        tokens = pa.concat_arrays([self._tokens.cast(pa.binary()), extra_array])

        def decode(id_lists: pa.ListArray) -> pa.Array:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
            offsets = sizes_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            return pc.binary_join(list_array(tokens.take(masked_ids), offsets), b"")

        return decode

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece, writing its token ids to a flat buffer starting at its byte offset."""
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _PADDING, np.int32)
        ids[starts] = pc.index_in(pieces, self._tokens).fill_null(_PADDING).to_numpy()
        needs_merging = ids[starts] == _PADDING
        fits_row = lengths <= MAX_ROW_BYTES
        buckets = np.ceil(2 * np.log2(lengths))
        for bucket in np.unique(buckets[needs_merging & fits_row]):
            rows = np.flatnonzero(needs_merging & fits_row & (buckets == bucket))
            positions = concat_ranges(starts[rows], lengths[rows])
            is_filled = np.arange(lengths[rows].max() + 1) < lengths[rows, None]
            matrix = np.full(is_filled.shape, _PADDING, np.int32)
            matrix[is_filled] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[is_filled]
        for row in np.flatnonzero(needs_merging & ~fits_row):
            merged = self._merge_long_piece(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged)] = merged
        is_token = ids != _PADDING
        return list_array(ids[is_token], sizes_to_offsets(is_token)[offsets])

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges until no row has a mergeable pair.

        The last column must be padding, so that index -1 also wraps around to padding.
        """
        result, original_rows = np.full_like(ids, _PADDING), np.arange(len(ids))
        ranks = self._pairs.ranks(ids, np.roll(ids, -1, axis=1))
        while len(ids):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), merge_pos]
            can_merge = merged != _NO_RANK
            if not can_merge.all():
                result[original_rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
                ids, ranks, original_rows, merge_pos, merged = (
                    values[can_merge]
                    for values in (ids, ranks, original_rows, merge_pos, merged)
                )
            is_prefix = np.arange(ids.shape[1] - 1) <= merge_pos[:, None]
            ids, ranks = (
                np.where(is_prefix, arr[:, :-1], arr[:, 1:]) for arr in (ids, ranks)
            )
            rows = np.arange(len(ids))
            ids[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._pairs.ranks(
                ids[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self._pairs.ranks(merged, ids[rows, merge_pos + 1])
        return result

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a long piece using a min-heap of candidate pairs.

        Tokens form a linked list indexed by start offset. A token that has been merged into its
        predecessor has no successor.
        """
        size, heap = len(piece), []
        next_pos = [*range(1, size + 1), None]
        prev_pos = list(range(-1, size))

        def push_candidate(start: int) -> None:
            end = next_pos[next_pos[start]]
            if end is not None and piece[start:end] in self._ranks:
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_pos[start]
            if middle is not None and next_pos[middle] == end:
                next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
                push_candidate(start)
                if start:
                    push_candidate(prev_pos[start])
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(next_pos) if end
        ]


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize the full text into a ``token_ids`` column. No string is treated as a special token.

    Null or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are
    encoded independently, so duplicates are preserved and empty input gives empty output.
    """
    return annotate(
        docs,
        text_or_empty(text_column),
        lambda texts: [vocabulary.encode(texts)],
        "token_ids array<int>",
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column.

    A null array is treated as empty. An array containing a null or unknown id decodes to null.
    """
    decode = vocabulary.decoder()
    return annotate(df, column(ids_column), lambda ids: [decode(ids)], "decoded binary")


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` to use one Python worker per task instead of two.

    Also adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers.
    """
    decode = vocabulary.decoder()

    def round_trip_batch(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts)
        packed = ids.values.to_numpy().astype("<u4").view(np.uint8)
        return [ids, binary_array(packed, 4 * ids.offsets.to_numpy()), decode(ids)]

    fields = "token_ids array<int>, packed_ids binary, decoded binary"
    return annotate(docs, text_or_empty(text_column), round_trip_batch, fields)
