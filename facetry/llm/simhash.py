"""Group near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

Fingerprints are deduplicated, then split into more bands than the maximum distance. Any two within
that distance therefore match on some combination of bands and share its bucket. Buckets are
searched with bit-sliced comparisons in bounded-size tiles, and each tile emits a spanning forest
instead of all matching pairs. The search is exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetry.frames import make_unique_name, alias_columns
from facetry.functions.text import column
from facetry.llm.arrays import as_binary
from facetry.llm.batches import annotate
from facetry.llm.bit_slices import unpack_bits, find_near_pairs
from facetry.llm.columns import row_key, text_or_empty
from facetry.llm.tiles import in_tiles, align_batches_to_tiles, with_component_ids
from facetry.operators.components import union_trees
from facetry.operators.skew import lookup_join
from facetry.sources.scratch import materialize

SHINGLE_SEED = 42
BLOCK_SIZE = 2048

_VOTES_PER_BATCH = (1 << 16) - 1
_MAX_MATCHING_BANDS = 3


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted_words = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        votes += unpack_bits(hashes[start : start + _VOTES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes), bitorder="little"), "little"
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component, where edges link
    fingerprints within Hamming distance ``radius``. Text is split on ASCII whitespace, and only
    A-Z is lowercased.

    Text shorter than a shingle is treated as one shingle. Null or blank text has fingerprint zero,
    which is matched like any other. Every row counts as a document, even with a null or duplicate
    id; a group with only null ids has a null ``component_id``. Empty input returns an empty result.
    """
    grouped = _assign_groups(
        docs, shingle_words, radius, id_column, text_column, block_size
    )
    return grouped.select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def deduplicate_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group, choosing the smallest id (nulls last)."""
    grouped = _assign_groups(
        docs, shingle_words, radius, id_column, text_column, block_size
    )
    # Identify groups by their minimum fingerprint, since ids may be null or duplicated.
    first_row_key = F.min(F.struct(F.isnull("id"), "id", "row"))["row"]
    key_column = make_unique_name("_row", docs.columns)
    rank_column = make_unique_name("_copy", docs.columns)
    canonical_keys = (
        grouped.groupBy("root").agg(first_row_key.alias(key_column)).select(key_column)
    )
    # Cast the key to the exact join key type so the window below needs no extra shuffle.
    join_key = row_key(id_column, text_column).cast(
        canonical_keys.schema[key_column].dataType
    )
    canonical_docs = docs.withColumn(key_column, join_key).join(
        canonical_keys, key_column
    )
    ranked = canonical_docs.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
    )
    return ranked.filter(F.col(rank_column) == 1).select(*map(column, docs.columns))


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    id_column: str,
    text_column: str,
    block_size: int,
) -> DataFrame:
    """Return each row's ``id``, ``row`` key, fingerprint (as ``node``) and connected component."""
    if shingle_words < 1 or not 0 <= radius < 32:
        raise ValueError(
            "a shingle needs a word, and the radius must be between 0 and 31"
        )

    def compute_fingerprints(texts: pa.Array) -> list:
        fingerprints = [
            fingerprint(text, shingle_words) for text in as_binary(texts).to_pylist()
        ]
        return [np.array(fingerprints, np.uint64).view(np.int64)]

    rows = docs.select(
        *alias_columns(id=column(id_column), row=row_key(id_column, text_column)),
        text_or_empty(text_column).alias("text"),
    )
    rows = materialize(
        annotate(rows, F.col("text"), compute_fingerprints, "node bigint").drop("text")
    )
    nodes = materialize(rows.groupBy("node").agg(F.min("id").alias("smallest_id")))
    masks = (
        np.array(bucket_masks(nodes.count(), radius, block_size), np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = F.array(
        *[F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks]
    )
    tiles = in_tiles(
        nodes.select("node", F.explode(buckets).alias("bucket")), block_size
    )
    edges = tiles.mapInArrow(
        partial(_build_spanning_forests, radius=radius), "node bigint, parent bigint"
    )
    return lookup_join(rows, with_component_ids(nodes, edges), ["node"])


def bucket_masks(num_fingerprints: int, radius: int, block_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    Larger inputs use more and wider masks so that random collisions do not fill the buckets.
    """
    for matching_bands in range(1, _MAX_MATCHING_BANDS + 1):
        num_bands = radius + matching_bands
        if num_fingerprints <= block_size // 4 << 64 * matching_bands // num_bands:
            break
    band_bounds = [64 * band // num_bands for band in range(num_bands + 1)]
    band_masks = [(1 << high) - (1 << low) for low, high in pairwise(band_bounds)]
    return [
        sum(selected_masks)
        for selected_masks in combinations(band_masks, matching_bands)
    ]


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in align_batches_to_tiles(batches):
        nodes = batch["node"].to_numpy()
        roots = np.arange(len(batch))
        tile_ends = np.repeat(bounds[1:], np.diff(bounds))
        for pairs in find_near_pairs(nodes.view(np.uint64), tile_ends, radius):
            roots = union_trees(roots, pairs)
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )
