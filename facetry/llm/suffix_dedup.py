"""Remove long duplicate byte substrings using a sharded suffix array.

An L-byte substring is a duplicate if its suffix shares its first L bytes with an adjacent entry in
the suffix array. The array is bucketed by each suffix's *seed*, or minimizer: the half-length
substring with the smallest hash in its first L bytes. Equal substrings have equal seeds, and
consecutive suffixes usually share a seed, so a *run* of suffixes is shuffled as one text slice.

1. Count the runs in each bucket. A bucket with a single run has nothing to compare, so its text is
   not shuffled.
2. Deep-shallow sort the remaining buckets in their shards. Identical runs are sorted only once.
   Skewed buckets with many distinct runs are repartitioned per suffix by a hash of all L bytes.
3. Send the duplicate positions back to their source documents.

Hashes are used only for partitioning. Every duplicate is verified by comparing the actual bytes.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.llm.arrays import (
    as_binary,
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    index_in,
    list_array,
    mix64,
    batch_slices,
    concat_ranges,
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
from facetry.llm.suffix_sort import suffix_ranks

# Number of suffixes per seed selection batch, sized to keep the hashes in the CPU cache.
_SCAN_BATCH_SIZE = 1 << 15
# Approximate cap on run length, needed because periodic text has the same seed throughout.
_MAX_SUFFIXES_PER_RUN = 512
_SORT_BATCH_SIZE = 1 << 16

_SEED_OCCURRENCE_DTYPE = np.dtype(
    [("seed", "<u4"), ("variant", "<u2"), ("recurs", "?")]
)
_SEED_STATUS_DTYPE = np.dtype([("seed", "<u4"), ("crowded", "?")])
_DUPLICATE_RUN_DTYPE = np.dtype([("start", "<i8"), ("suffixes", "<i4")])
_SUFFIX_RUN_SCHEMA = (
    "source int, start long, suffixes long, bucket long, text binary, picks array<int>"
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    bucket_stretches: int = 2048,
) -> DataFrame:
    """Remove all occurrences of every duplicated substring of ``length`` UTF-8 bytes.

    Occurrences may be in the same document and may overlap, but never cross document boundaries.
    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (merged byte ranges, end exclusive) and
    ``kept_bytes``, which is binary because a span may split a multibyte character. Buckets with
    more than ``bucket_stretches`` distinct suffix runs are split, which does not affect the result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Ids are used only
    for partitioning and may be null or duplicated; a duplicate row counts as duplicate text. Empty
    input returns an empty result.
    """
    if not 1 <= length <= _SCAN_BATCH_SIZE:
        raise ValueError(f"the length must be between 1 and {_SCAN_BATCH_SIZE}")
    chunks = ChunkedDocuments(docs, id_column, text_column, chunk_bytes)
    stage_kwargs = {"length": length, "shards": chunks.count}
    seed_occurrences = chunks.ask(partial(_emit_seed_occurrences, **stage_kwargs))
    seed_statuses = apply_per_shard(
        seed_occurrences, partial(_classify_buckets, limit=bucket_stretches)
    )
    candidate_runs = chunks.follow_up(
        seed_statuses, partial(_emit_candidate_runs, **stage_kwargs), _SUFFIX_RUN_SCHEMA
    )
    duplicates = apply_per_shard(
        _assign_target_shards(candidate_runs, **stage_kwargs),
        partial(_find_duplicate_suffixes, length=length),
    )
    output_schema = f"n_bytes bigint, n_removed bigint, removed_spans {SPAN_LIST_SCHEMA}, kept_bytes binary"
    return chunks.annotate(
        duplicates, partial(_remove_duplicate_spans, length=length), output_schema
    )


class _SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes that share a seed.

    ``buckets`` packs the shard number followed by 32 bits of the seed hash. ``variants`` holds a
    short hash of each run's text, and ``recurs`` flags runs that contain their seed more than once.
    """

    starts: np.ndarray
    suffixes: np.ndarray
    buckets: np.ndarray
    variants: np.ndarray
    recurs: np.ndarray


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(front: np.ndarray, back: np.ndarray) -> np.ndarray:
    return (front ^ (front >> 31)) * np.uint64(0x9E3779B97F4A7C15) + back


def _scan(
    data: np.ndarray, split_points: np.ndarray, length: int, shards: int
) -> _SuffixRuns:
    """Find the suffix runs in one batch of text, starting a new run at each split point."""
    seed_bytes = (length + 1) // 2
    num_candidates = length - seed_bytes + 1
    position_mask = np.uint64(2 * _SCAN_BATCH_SIZE - 1)
    hashes = _rolling_reduce(data.astype(np.uint64), seed_bytes, _combine_hashes)
    indexed_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _rolling_reduce(indexed_hashes, num_candidates, np.minimum)
    starts = np.union1d(find_runs(minimizers)[0], split_points)
    seeds = hashes[minimizers[starts] & position_mask]
    group_starts, group_sizes = find_runs(
        seeds,
        starts // _MAX_SUFFIXES_PER_RUN,
        np.searchsorted(split_points, starts, "right"),
    )
    starts = starts[group_starts]
    suffix_counts = np.diff(starts, append=len(minimizers))
    variants = mix64(
        _combine_hashes(
            hashes[starts], hashes[starts + suffix_counts + num_candidates - 2]
        )
    )
    buckets = mix64(seeds[group_starts]) % np.uint64(shards << 32)
    return _SuffixRuns(
        starts, suffix_counts, buckets, variants.astype(np.uint16), group_sizes > 1
    )


def _build_suffix_runs(
    data: np.ndarray, bounds: np.ndarray, length: int, shards: int
) -> _SuffixRuns:
    """Build runs covering every suffix with at least ``length`` bytes left in its document."""
    split_points = np.union1d(bounds, bounds - length + 1)
    num_suffixes = max(0, len(data) - length + 1)
    batches = []
    for start in range(0, num_suffixes + 1, _SCAN_BATCH_SIZE):
        stop = min(num_suffixes, start + _SCAN_BATCH_SIZE)
        batch_splits = split_points[
            slice(*np.searchsorted(split_points, [start, stop]))
        ]
        batch = _scan(
            data[start : stop + length - 1], batch_splits - start, length, shards
        )
        batches.append(batch._replace(starts=batch.starts + start))
    runs = _SuffixRuns(*map(np.concatenate, zip(*batches, strict=True)))
    in_bounds = (
        runs.starts + length <= bounds[np.searchsorted(bounds, runs.starts, "right")]
    )
    return _SuffixRuns(*(values[in_bounds] for values in runs))


def _emit_seed_occurrences(chunk: Chunk, length: int, shards: int) -> pa.Table:
    """Emit one record per distinct (bucket, variant) pair in the chunk."""
    runs = _build_suffix_runs(*flatten_bytes(chunk.texts), length, shards)
    order = np.lexsort((runs.variants, runs.buckets))
    group_starts, group_sizes = find_runs(runs.buckets[order], runs.variants[order])
    distinct_rows = order[group_starts]
    buckets = runs.buckets[distinct_rows]
    is_repeated = runs.recurs[distinct_rows] | (group_sizes > 1)
    return pack_records(
        chunk.number,
        buckets >> 32,
        _SEED_OCCURRENCE_DTYPE,
        buckets,
        runs.variants[distinct_rows],
        is_repeated,
    )


def _classify_buckets(shard: int, parcels: pa.Table, limit: int) -> pa.Table:
    """Return to each chunk its seeds that occur more than once, flagging those in skewed buckets."""
    occurrences, sources = unpack_records(parcels, _SEED_OCCURRENCE_DTYPE)
    order = np.argsort(
        occurrences["seed"].astype(np.uint64) << 16 | occurrences["variant"]
    )
    occurrences = occurrences[order]
    sources = sources[order]
    _, seed_counts = find_runs(occurrences["seed"])
    _, variant_counts = find_runs(
        occurrences["seed"][find_runs(occurrences["seed"], occurrences["variant"])[0]]
    )
    is_repeated = np.repeat(seed_counts > 1, seed_counts) | occurrences["recurs"]
    is_skewed = np.repeat(variant_counts > limit, seed_counts)
    return pack_records(
        shard,
        sources[is_repeated],
        _SEED_STATUS_DTYPE,
        occurrences["seed"][is_repeated],
        is_skewed[is_repeated],
    )


def _deduplicate_texts(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct text and a mask of rows with non-unique text."""
    codes = as_binary(texts).dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    return first_indices, counts[codes] > 1


class _SuffixSortResult:
    """The result of sorting the suffixes in a set of runs, which must be grouped by bucket."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        suffixes: np.ndarray,
        buckets: np.ndarray,
        length: int,
    ):
        self._bounds = sizes_to_offsets(suffixes)
        bucket_bounds = sizes_to_offsets(find_runs(buckets)[1])
        bucket_sizes = np.diff(self._bounds[bucket_bounds])
        self._is_tied, self._is_delegate = np.zeros((2, self._bounds[-1]), bool)
        for bucket_slice in batch_slices(bucket_sizes, _SORT_BATCH_SIZE):
            start, stop = bucket_bounds[[bucket_slice.start, bucket_slice.stop]]
            positions = concat_ranges(starts[start:stop], suffixes[start:stop])
            ranks = suffix_ranks(data, positions, bucket_sizes[bucket_slice], length)
            suffix_array = np.empty_like(positions)
            suffix_array[ranks] = positions
            suffix_slice = slice(self._bounds[start], self._bounds[stop])
            self._is_tied[suffix_slice] = np.bincount(ranks)[ranks] > 1
            self._is_delegate[suffix_slice] = suffix_array[ranks] == positions

    def ties(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the run index, offset within the run, and size of each range of duplicate suffixes."""
        run_indices = np.repeat(np.arange(len(self._bounds) - 1), np.diff(self._bounds))
        starts, sizes = find_runs(run_indices, self._is_tied)
        starts, sizes = starts[self._is_tied[starts]], sizes[self._is_tied[starts]]
        return run_indices[starts], starts - self._bounds[run_indices[starts]], sizes

    def delegates(self) -> pa.Array:
        """Return per-run offset lists that together select one representative per distinct suffix."""
        representatives = np.flatnonzero(self._is_delegate)
        bounds = np.searchsorted(representatives, self._bounds)
        offsets = representatives - np.repeat(self._bounds[:-1], np.diff(bounds))
        return list_array(offsets.astype(np.int32), bounds)


def _emit_candidate_runs(
    chunk: Chunk, parcels: pa.Table, length: int, shards: int
) -> pa.Table:
    """Emit the chunk's distinct runs that need sorting, followed by its local duplicates.

    For runs in skewed buckets, only the suffixes listed in ``picks`` need sorting. Duplicates found
    within the chunk are emitted without text, to a bucket in the shard with the chunk's number. A
    frequent passage is therefore shuffled once per chunk rather than once per document.
    """
    data, bounds = flatten_bytes(chunk.texts)
    runs = _build_suffix_runs(data, bounds, length, shards)
    seed_statuses, sources = unpack_records(parcels, _SEED_STATUS_DTYPE)
    status_indices = index_in(runs.buckets, sources << 32 | seed_statuses["seed"])
    candidates = np.flatnonzero(status_indices >= 0)
    candidates = candidates[np.argsort(status_indices[candidates], kind="stable")]
    starts = runs.starts[candidates]
    suffix_counts = runs.suffixes[candidates]
    buckets = runs.buckets[candidates]
    text_slices = map(
        slice, starts.tolist(), (starts + suffix_counts + length - 1).tolist()
    )
    texts = pa.array(list(map(data.tobytes().__getitem__, text_slices)), pa.binary())

    distinct_rows, has_duplicate = _deduplicate_texts(texts)
    is_skewed = seed_statuses["crowded"][status_indices[candidates[distinct_rows]]]
    skewed_rows = distinct_rows[is_skewed]
    local_sort = _SuffixSortResult(
        data,
        starts[skewed_rows],
        suffix_counts[skewed_rows],
        buckets[skewed_rows],
        length,
    )
    run_indices, offsets, sizes = local_sort.ties()
    runs_to_sort = {
        "start": starts[distinct_rows],
        "suffixes": suffix_counts[distinct_rows],
        "bucket": buckets[distinct_rows].astype(np.int64),
        "text": texts.take(distinct_rows),
        "picks": local_sort.delegates().take(
            pa.array(is_skewed.cumsum() - 1, mask=~is_skewed)
        ),
    }
    local_duplicates = {
        "start": np.concatenate(
            [starts[has_duplicate], starts[skewed_rows[run_indices]] + offsets]
        ),
        "suffixes": np.concatenate([suffix_counts[has_duplicate], sizes]),
        "bucket": np.full(has_duplicate.sum() + len(run_indices), chunk.number << 32),
    }
    combined = pa.concat_tables(
        [pa.table(runs_to_sort), pa.table(local_duplicates)], promote_options="default"
    )
    return combined.append_column(
        "source", pa.array(np.full(len(combined), chunk.number, np.int32))
    )


def _assign_target_shards(stretches: DataFrame, length: int, shards: int) -> DataFrame:
    """Add each run's ``target`` shard, exploding ``picks`` into rebucketed single-suffix runs."""
    offset = F.col("pick")
    text = F.substring("text", offset + 1, F.lit(length))
    suffix_columns = {
        "start": F.col("start") + offset,
        "suffixes": F.lit(1),
        "bucket": F.pmod(F.xxhash64(text), F.lit(shards << 32)),
        "text": text,
    }
    exploded = stretches.withColumn("pick", F.explode_outer("picks")).withColumns(
        {
            name: F.when(offset.isNull(), F.col(name)).otherwise(expr)
            for name, expr in suffix_columns.items()
        }
    )
    return exploded.drop("pick", "picks").withColumn(
        "target", F.shiftright("bucket", 32).cast("int")
    )


def _find_duplicate_suffixes(shard: int, stretches: pa.Table, length: int) -> pa.Table:
    """Sort a shard's buckets and send the ranges of duplicate suffixes to their source chunks."""
    sources, source_starts, suffix_counts, buckets = (
        stretches[name].to_numpy() for name in ("source", "start", "suffixes", "bucket")
    )
    data, bounds = flatten_bytes(stretches["text"])
    distinct_rows, has_duplicate = _deduplicate_texts(stretches["text"])
    has_text = np.diff(bounds) > 0
    distinct_rows = distinct_rows[has_text[distinct_rows]]
    distinct_rows = distinct_rows[np.argsort(buckets[distinct_rows], kind="stable")]
    sort_result = _SuffixSortResult(
        data,
        bounds[distinct_rows],
        suffix_counts[distinct_rows],
        buckets[distinct_rows],
        length,
    )
    run_indices, offsets, sizes = sort_result.ties()
    is_full_match = has_duplicate | ~has_text
    partial_match_rows = distinct_rows[run_indices]
    targets = np.concatenate([sources[is_full_match], sources[partial_match_rows]])
    starts = np.concatenate(
        [source_starts[is_full_match], source_starts[partial_match_rows] + offsets]
    )
    return pack_records(
        shard,
        targets,
        _DUPLICATE_RUN_DTYPE,
        starts,
        np.concatenate([suffix_counts[is_full_match], sizes]),
    )


def _remove_duplicate_spans(chunk: Chunk, parcels: pa.Table, length: int) -> list:
    data, bounds = flatten_bytes(chunk.texts)
    duplicates, _ = unpack_records(parcels, _DUPLICATE_RUN_DTYPE)
    spans = MergedSpans(
        duplicates["start"],
        duplicates["start"] + duplicates["suffixes"] + length - 1,
        bounds,
    )
    byte_counts = np.diff(bounds)
    removed_counts = spans.sizes()
    kept_bytes = binary_array(
        data[spans.kept()], sizes_to_offsets(byte_counts - removed_counts)
    )
    return [byte_counts, removed_counts, spans.lists(), kept_bytes]
