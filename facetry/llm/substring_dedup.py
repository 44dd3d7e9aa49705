"""Remove word sequences that occur in an earlier document, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half a window, rounded up. Every window
contains one of these anchor blocks, so any duplicate of the window contains the block too.

1. Build a sharded hash index of the anchors and probe it with the block starting at every word.
2. Extend each hit in both directions to every window containing it. These candidate windows are
   grouped by fingerprint, so a block shared by n documents costs n records rather than n^2 pairs.
3. Merge the windows that occur in an earlier document into maximal spans and remove them.

A hash collision in step 1 only adds work. In step 2, windows are considered equal if they map to
the same shard and match on 64 additional hash bits.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from facetry.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    hash_pairs,
    index_in,
    list_array,
    mix64,
    find_runs,
)
from facetry.llm.chunks import (
    CHUNK_BYTES,
    Chunk,
    ChunkedDocuments,
    pack_records,
    apply_per_shard,
    unpack_records,
)
from facetry.llm.spans import SPAN_LIST_SCHEMA, MergedSpans

# The upper 30 bits hold the block hash. The two lowest bits flag whether the block is an anchor in
# the chunk and whether it occurs there more than once.
_PROBE_DTYPE = np.dtype([("block", "<u4")])
_ANCHOR = np.uint64(1)
_SEVERAL = np.uint64(2)
_FLAGS = np.uint64(3)

_EXTENSION_DTYPE = np.dtype(
    [("window", "<u8"), ("first_id", "<i8"), ("has_later", "?")]
)
_REPEAT_DTYPE = np.dtype([("window", "<u8"), ("first_id", "<i8")])

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Text is split on ASCII whitespace, and ids must be integers. Adds ``n_words``, ``n_removed``,
    ``removed_spans`` (word offsets, end exclusive) and ``kept_text`` (the remaining words, joined
    by single spaces). Duplicates are detected on the original input, before any removal.

    Null text is treated as empty, and nothing is removed from text shorter than the window. Rows
    are evaluated individually, and rows sharing an id are not deduplicated against each other. Rows
    with a null id keep all their words and are excluded from matching. Empty input returns an
    empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    chunks = ChunkedDocuments(docs, id_column, text_column, chunk_bytes)
    stage_kwargs = {"window": window, "shards": chunks.count}
    hits = apply_per_shard(
        chunks.ask(partial(_emit_block_hashes, **stage_kwargs)), _match_anchors
    )
    duplicates = apply_per_shard(
        chunks.follow_up(hits, partial(_emit_candidate_windows, **stage_kwargs)),
        _find_duplicate_windows,
    )
    output_schema = f"n_words bigint, n_removed bigint, removed_spans {SPAN_LIST_SCHEMA}, kept_text string"
    return chunks.annotate(
        duplicates, partial(_remove_duplicate_spans, window=window), output_schema
    )


class _HashedWords:
    """A chunk's words flattened into one sequence, with two independent hashes per word."""

    def __init__(self, chunk: Chunk):
        data, byte_bounds = flatten_bytes(chunk.texts)
        is_word_byte = (data != 32) & ((data < 9) | (data > 13))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[byte_bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        inclusive_ends = np.flatnonzero(is_boundary[1:] & is_word_byte)
        self.words = binary_array(
            data[is_word_byte], sizes_to_offsets(inclusive_ends - starts + 1)
        )
        self.bounds = np.searchsorted(starts, byte_bounds)

        encoded = self.words.dictionary_encode()
        self._lanes = hash_pairs(encoded.dictionary)
        self._codes = encoded.indices.to_numpy()

        word_counts = np.diff(self.bounds)
        has_id = chunk.ids.is_valid().to_numpy()
        self.ids = np.repeat(
            chunk.ids.cast(pa.int64()).fill_null(0).to_numpy(), word_counts
        )
        self.offsets = np.arange(len(starts)) - np.repeat(self.bounds[:-1], word_counts)
        self._room = np.repeat(word_counts * has_id, word_counts) - self.offsets

    def starts(self, width: int) -> np.ndarray:
        """Return the start of every ``width``-word sequence within one document with a non-null id."""
        return np.flatnonzero(self._room >= width)

    def hashes(self, width: int, lane: int = 0) -> np.ndarray:
        """Return the hash of the ``width`` words starting at each position."""
        word_hashes = self._lanes[lane][self._codes]
        window_hashes = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
        for shift in range(width):
            window_hashes ^= window_hashes >> 29
            window_hashes *= _HASH_MULTIPLIER
            window_hashes += word_hashes[shift : shift + len(window_hashes)]
        return mix64(window_hashes)

    def blocks(self, width: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and key of every ``width``-word block.

        The key packs the shard number and a ``_PROBE_DTYPE`` value with its flags cleared.
        """
        starts = self.starts(width)
        return starts, self.hashes(width)[starts] % np.uint64(shards << 32) & ~_FLAGS


def _block_width(window: int) -> int:
    return (window + 1) // 2


def _emit_block_hashes(chunk: Chunk, window: int, shards: int) -> pa.Table:
    """Emit each distinct block hash in the chunk to its shard."""
    words = _HashedWords(chunk)
    width = _block_width(window)
    starts, blocks = words.blocks(width, shards)
    blocks = np.sort(blocks | (words.offsets[starts] % width == 0) * _ANCHOR)
    group_starts, group_sizes = find_runs(blocks & ~_FLAGS)
    probes = blocks[group_starts + group_sizes - 1] | (group_sizes > 1) * _SEVERAL
    return pack_records(chunk.number, probes >> 32, _PROBE_DTYPE, probes)


def _match_anchors(shard: int, parcels: pa.Table) -> pa.Table:
    """Return to each chunk its blocks that are an anchor in any chunk and occur more than once."""
    probes, sources = unpack_records(parcels, _PROBE_DTYPE)
    sorted_probes = np.sort(probes["block"].astype(np.uint64) << 32 | sources)
    blocks = sorted_probes >> 32
    sources = sorted_probes.astype(np.uint32)
    group_starts, group_sizes = find_runs(blocks & ~_FLAGS)
    flags = np.bitwise_or.reduceat(blocks, group_starts) | (group_sizes > 1) * _SEVERAL
    is_hit = np.repeat(flags & _FLAGS == _FLAGS, group_sizes)
    return pack_records(shard, sources[is_hit], _PROBE_DTYPE, blocks[is_hit] & ~_FLAGS)


def _emit_candidate_windows(
    chunk: Chunk, parcels: pa.Table, window: int, shards: int
) -> pa.Table:
    """Emit each distinct window containing a hit, with its earliest document id in this chunk."""
    words = _HashedWords(chunk)
    width = _block_width(window)
    matches, sources = unpack_records(parcels, _PROBE_DTYPE)
    starts, blocks = words.blocks(width, shards)
    hits = starts[index_in(blocks, sources << 32 | matches["block"]) >= 0]
    cumulative_hits = sizes_to_offsets(np.bincount(hits, minlength=len(words.ids)))
    starts = words.starts(window)
    starts = starts[
        cumulative_hits[starts + window - width + 1] > cumulative_hits[starts]
    ]

    window_hashes = words.hashes(window)
    starts = starts[np.argsort(window_hashes[starts], kind="stable")]
    group_starts, group_sizes = find_runs(window_hashes[starts])
    first_pos = starts[group_starts]
    last_pos = starts[group_starts + group_sizes - 1]
    target_shards = words.hashes(window, lane=1)[first_pos] % shards
    has_later = words.ids[last_pos] > words.ids[first_pos]
    return pack_records(
        chunk.number,
        target_shards,
        _EXTENSION_DTYPE,
        window_hashes[first_pos],
        words.ids[first_pos],
        has_later,
    )


def _find_duplicate_windows(shard: int, parcels: pa.Table) -> pa.Table:
    """Send each window's earliest document id to the chunks that contain it in a later document."""
    candidates, sources = unpack_records(parcels, _EXTENSION_DTYPE)
    order = np.argsort(candidates["window"])
    candidates = candidates[order]
    sources = sources[order]
    group_starts, group_sizes = find_runs(candidates["window"])
    first_id = np.repeat(
        np.minimum.reduceat(candidates["first_id"], group_starts), group_sizes
    )
    is_duplicate = candidates["has_later"] | (candidates["first_id"] > first_id)
    return pack_records(
        shard,
        sources[is_duplicate],
        _REPEAT_DTYPE,
        candidates["window"][is_duplicate],
        first_id[is_duplicate],
    )


def _remove_duplicate_spans(chunk: Chunk, parcels: pa.Table, window: int) -> list:
    words = _HashedWords(chunk)
    duplicates, _ = unpack_records(parcels, _REPEAT_DTYPE)
    starts = words.starts(window)
    match_indices = index_in(words.hashes(window)[starts], duplicates["window"].copy())
    starts = starts[match_indices >= 0]
    match_indices = match_indices[match_indices >= 0]
    starts = starts[duplicates["first_id"][match_indices] < words.ids[starts]]

    spans = MergedSpans(starts, starts + window, words.bounds)
    word_counts = np.diff(words.bounds)
    removed_counts = spans.sizes()
    kept_words = list_array(
        words.words.filter(spans.kept()), sizes_to_offsets(word_counts - removed_counts)
    )
    return [
        word_counts,
        removed_counts,
        spans.lists(),
        pc.binary_join(kept_words, b" ").view(pa.string()),
    ]
