"""Remove lines shared by many documents, using a sharded minimal perfect hash index.

The index stores neither text nor keys. Within each shard, a perfect hash maps each distinct line to
a slot in a fingerprint array and a document count array, using under nine bytes per line. If the
index fits within the session's broadcast threshold, it is broadcast and probed locally. Otherwise,
each chunk of documents shuffles its distinct line hashes to the shards, which look them up and
return the keys of the common lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.llm.arrays import (
    as_binary,
    sizes_to_offsets,
    hash_pairs,
    index_in,
    list_array,
    find_runs,
)
from facetry.llm.batches import annotate, split_into_batches
from facetry.llm.chunks import (
    CHUNK_BYTES,
    SHUFFLE_BLOCK_SCHEMA,
    Chunk,
    ChunkedDocuments,
    choose_group_count,
    pack_records,
    apply_per_shard,
    unpack_records,
)
from facetry.llm.columns import text_or_empty
from facetry.llm.perfect_hash import PerfectHash
from facetry.operators.sizing import broadcast_threshold
from facetry.sources.scratch import materialize

SHARD_LINES = 1 << 20

_COUNTED_BYTES = 16 << 20
_MAX_COUNT = np.iinfo(np.uint32).max

_LINE_COUNT_DTYPE = np.dtype(
    [("key", "<u8"), ("fingerprint", "<u4"), ("documents", "<u4")]
)
_PROBE_DTYPE = np.dtype([("key", "<u8"), ("fingerprint", "<u4")])
_COMMON_LINE_DTYPE = np.dtype([("key", "<u8")])
_SHARD_SCHEMA = "shard int, bitmap binary, level_words array<bigint>, fingerprints binary, counts binary"
_RESULT_SCHEMA = "n_lines bigint, n_dropped bigint, kept_text string"


@dataclass(frozen=True)
class LineIndex:
    """Per-line document counts, stored as a materialized table with one row per shard."""

    table: DataFrame
    shards: int

    def size_in_bytes(self) -> int:
        """Return the total size of the bitmap, fingerprint and count arrays."""
        shard_size = sum(
            F.octet_length(name) for name in ("bitmap", "fingerprints", "counts")
        )
        return self.table.agg(F.sum(shard_size)).first()[0] or 0


def build_line_index(
    docs: DataFrame, text_column: str = "text", shard_lines: int = SHARD_LINES
) -> LineIndex:
    """Build an index of document counts for every distinct non-blank line.

    Lines are split on ``\\n`` and normalized by trimming ASCII whitespace and lowercasing A-Z. Two
    lines are treated as equal if they hash to the same shard and the same 64-bit key.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    line_count = texts.agg(F.sum(newline_count + 1)).first()[0] or 0
    shards = choose_group_count(docs.sparkSession, line_count, shard_lines)

    def compute_partial_counts(batches):
        for text_batch in split_into_batches(
            (batch["text"] for batch in batches), _COUNTED_BYTES
        ):
            lines = _HashedLines(text_batch, shards)
            yield from lines.parcels(
                0, _LINE_COUNT_DTYPE, lines.document_counts()
            ).to_batches()

    partial_counts = texts.mapInArrow(compute_partial_counts, SHUFFLE_BLOCK_SCHEMA)
    return LineIndex(
        materialize(apply_per_shard(partial_counts, _build_shard, _SHARD_SCHEMA)),
        shards,
    )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop every occurrence of lines that appear in at least ``min_documents`` documents.

    Counts come from ``index``, which is built from ``docs`` by default. Adds ``n_lines``,
    ``n_dropped`` and ``kept_text`` (the remaining lines, unchanged and joined by ``\\n``).

    Null or empty text counts as one empty line, and blank lines are always kept. Every row counts
    as a document, including duplicates. IDs are only used for partitioning and may be null. Empty
    input produces an empty result.
    """
    if min_documents < 1:
        raise ValueError("a common line stands in at least one document")
    index = index or build_line_index(docs, text_column)
    if index.size_in_bytes() <= broadcast_threshold(docs.sparkSession):
        return _probe_in_place(docs, index, min_documents, text_column)
    return _probe_at_shards(
        ChunkedDocuments(docs, id_column, text_column, CHUNK_BYTES),
        index,
        min_documents,
    )


class _HashedLines:
    """Texts split into lines, with a shard, key and fingerprint for each distinct non-blank line."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, shards: int):
        doc_lines = pc.split_pattern(as_binary(texts), b"\n")
        self._lines = doc_lines.values
        self._bounds = doc_lines.offsets.to_numpy().astype(np.int64)
        normalized = [line.strip().lower() or None for line in np.asarray(self._lines)]
        encoded = pa.array(normalized, pa.large_binary()).dictionary_encode()
        self._codes = encoded.indices.fill_null(-1).to_numpy()
        self.keys, extra_bits = hash_pairs(encoded.dictionary)
        self.shards = (extra_bits >> 32) % shards
        self.fingerprints = extra_bits.astype(np.uint32)

    def document_counts(self) -> np.ndarray:
        """Return the number of documents containing each distinct line."""
        doc_indices = np.repeat(np.arange(len(self._bounds) - 1), np.diff(self._bounds))
        line_doc_pairs = np.unique(
            (self._codes.astype(np.int64) << 32 | doc_indices)[self._codes >= 0]
        )
        return np.bincount(line_doc_pairs >> 32, minlength=len(self.keys))

    def parcels(
        self, source: int, dtype: np.dtype, *extra_fields: np.ndarray
    ) -> pa.Table:
        """Pack one record per distinct line into shuffle blocks, partitioned by shard."""
        return pack_records(
            source, self.shards, dtype, self.keys, self.fingerprints, *extra_fields
        )

    def without(self, is_common: np.ndarray) -> list:
        """Drop the distinct lines flagged by ``is_common`` and return the ``_RESULT_SCHEMA`` columns."""
        keep_mask = ~np.append(is_common, False)[self._codes]
        kept_offsets = sizes_to_offsets(keep_mask)[self._bounds]
        kept_lines = list_array(
            self._lines.filter(keep_mask).cast(pa.binary()), kept_offsets
        )
        line_counts = np.diff(self._bounds)
        texts = pc.binary_join(kept_lines, b"\n").view(pa.string())
        return [line_counts, line_counts - np.diff(kept_offsets), texts]


def _build_shard(shard: int, parcels: pa.Table) -> pa.Table:
    partial_counts, _ = unpack_records(parcels, _LINE_COUNT_DTYPE)
    keys = np.unique(partial_counts["key"])
    perfect_hash = PerfectHash.build(keys)
    slots = perfect_hash.slots(partial_counts["key"])
    fingerprints = np.empty(len(keys), "<u4")
    fingerprints[slots] = partial_counts["fingerprint"]
    counts = np.minimum(
        np.bincount(slots, partial_counts["documents"]), _MAX_COUNT
    ).astype("<u4")
    return pa.table(
        {
            "shard": pa.array([shard], pa.int32()),
            "bitmap": [perfect_hash.bitmap.tobytes()],
            "level_words": [perfect_hash.level_words],
            "fingerprints": [fingerprints.tobytes()],
            "counts": [counts.tobytes()],
        }
    )


def _counts(shard: dict, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Look up document counts in one index shard, returning 0 for unknown lines."""
    slots = PerfectHash(
        np.frombuffer(shard["bitmap"], "<u8"), shard["level_words"]
    ).slots(keys)
    is_known = (slots >= 0) & (
        np.frombuffer(shard["fingerprints"], "<u4")[slots] == fingerprints
    )
    return np.frombuffer(shard["counts"], "<u4")[slots] * is_known


def _probe_in_place(
    docs: DataFrame, index: LineIndex, min_count: int, text_column: str
) -> DataFrame:
    rows_by_shard = {row.shard: row.asDict() for row in index.table.collect()}
    broadcast_index = docs.sparkSession.sparkContext.broadcast(rows_by_shard)
    shards = index.shards

    def filter_lines(texts: pa.Array) -> list:
        lines = _HashedLines(texts, shards)
        counts = np.zeros(len(lines.keys), np.int64)
        order = np.argsort(lines.shards)
        for indices in np.split(order, find_runs(lines.shards[order])[0])[1:]:
            if shard := broadcast_index.value.get(int(lines.shards[indices[0]])):
                counts[indices] = _counts(
                    shard, lines.keys[indices], lines.fingerprints[indices]
                )
        return lines.without(counts >= min_count)

    return annotate(
        docs, text_or_empty(text_column), filter_lines, _RESULT_SCHEMA, CHUNK_BYTES
    )


def _probe_at_shards(
    chunks: ChunkedDocuments, index: LineIndex, min_count: int
) -> DataFrame:
    shards = index.shards

    def probe_shard(key, index_rows, parcels):
        probes, sources = unpack_records(parcels, _PROBE_DTYPE)
        is_common = np.zeros(len(probes), bool)
        for shard in index_rows.to_pylist():
            is_common = (
                _counts(shard, probes["key"], probes["fingerprint"]) >= min_count
            )
        return pack_records(
            key[0].as_py(),
            sources[is_common],
            _COMMON_LINE_DTYPE,
            probes["key"][is_common],
        )

    def filter_lines(chunk: Chunk, parcels: pa.Table) -> list:
        lines = _HashedLines(chunk.texts, shards)
        return lines.without(
            index_in(lines.keys, unpack_records(parcels, _COMMON_LINE_DTYPE)[0]["key"])
            >= 0
        )

    probes = chunks.ask(
        lambda chunk: _HashedLines(chunk.texts, shards).parcels(
            chunk.number, _PROBE_DTYPE
        )
    )
    cogrouped = index.table.groupBy("shard").cogroup(probes.groupBy("target"))
    return chunks.annotate(
        cogrouped.applyInArrow(probe_shard, SHUFFLE_BLOCK_SCHEMA),
        filter_lines,
        _RESULT_SCHEMA,
    )
