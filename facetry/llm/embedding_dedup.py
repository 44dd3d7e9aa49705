"""Group near-duplicate embeddings by cosine similarity, using cross-polytope LSH for candidates.

Identical vectors are deduplicated first and keep their row count. A compact sketch of each vector
is shuffled to every bucket it probes. The full vector is shuffled only to buckets where the sketch
had a close match, and is compared by exact cosine with the vectors that have that home bucket. A
pair may collide in many hash tables but is counted only in the first, which is determined from the
hash codes. Each tile of a bucket can therefore emit link counts and a spanning forest without ever
writing out the pairs.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.frames import alias_columns, record
from facetry.functions.text import column
from facetry.llm.arrays import flatten_bytes
from facetry.llm.batches import annotate
from facetry.llm.cross_polytope import (
    CrossPolytopeHash,
    padded_width,
    probes_home_bucket,
    sketch_radius,
    compute_sketches,
)
from facetry.llm.tiles import in_tiles, align_batches_to_tiles, with_component_ids
from facetry.operators.components import union_trees
from facetry.operators.skew import lookup_join
from facetry.sources.scratch import materialize

# The bucket count scales with the input to keep the expected bucket size near this value.
_VECTORS_PER_BUCKET = 32
_COMPONENTS_PER_BATCH = 1 << 17

# Fraction of the false-negative budget given to the sketch filter. The hash tables get the rest.
_SKETCH_MISS_FRACTION = 0.1

# Probes are numbered across all tables. The first probe of each table is the vector's home bucket.
_PROBE_SCHEMA = "node bigint, bucket bigint, probe int"

HashesByWidth = dict[int, CrossPolytopeHash]


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    probes: int = 4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_size: int = 512,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``. A
    pair exactly at the threshold is found with probability ``recall`` at any input size, and more
    similar pairs with higher probability. There are no false positives. ``component_id`` is the
    minimum id in the connected component, and ``kept`` is true if it equals the row's id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different lengths. Rows with null or duplicate ids are included; a group with
    only null ids has a null ``component_id``. Empty input returns an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and probes >= 1):
        raise ValueError(
            "the cosine must lie in (0, 1], the recall in (0, 1), and probes be 1+"
        )
    rows = vectors.select(
        *alias_columns(
            id=column(id_column), vector=_valid_vector_or_null(column(vector_column))
        )
    )
    distinct_df = materialize(
        rows.groupBy("vector")
        .agg(*alias_columns(smallest_id=F.min("id"), copies=F.count("vector")))
        .filter("copies > 0")
        .withColumn("node", F.monotonically_increasing_id())
    )
    sketch_miss_rate = _SKETCH_MISS_FRACTION * (1 - recall)
    hashes = _tune_hashes(distinct_df, probes, min_cosine, recall + sketch_miss_rate)
    hashed_df = materialize(_with_hashes(distinct_df.drop("smallest_id"), hashes))
    sketch_filter = partial(
        _filter_by_sketch,
        probes=probes,
        radius=sketch_radius(min_cosine, sketch_miss_rate),
    )
    matched_probes_df = materialize(
        in_tiles(_explode_probes(hashed_df, probes), block_size)
        .mapInArrow(sketch_filter, _PROBE_SCHEMA)
        .groupBy("node")
        .agg(F.collect_set(F.struct("bucket", "probe")).alias("visits"))
    )
    candidates_df = materialize(hashed_df.join(matched_probes_df, "node")).select(
        "node", "copies", "vector", "codes", F.inline("visits")
    )
    verified_df = materialize(
        in_tiles(candidates_df, block_size).mapInArrow(
            partial(_verify_candidates, probes=probes, min_cosine=min_cosine),
            "node bigint, parent bigint, links bigint",
        )
    )
    link_counts_df = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = with_component_ids(
        _replace_vector_with_digest(distinct_df).join(link_counts_df, "node", "left"),
        verified_df.drop("links"),
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(
        _replace_vector_with_digest(rows), nodes_df, ["digest"], "left"
    ).select(
        F.col("id").alias(id_column),
        *alias_columns(
            n_links=F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1),
            component_id=component_id,
            kept=component_id.eqNullSafe(F.col("id")),
        ),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _replace_vector_with_digest(rows: DataFrame) -> DataFrame:
    """Replace ``vector`` with a 128-bit ``digest``."""
    digest = record(low=F.xxhash64("vector"), high=F.xxhash64(F.lit(1), "vector"))
    return rows.withColumn("digest", digest).drop("vector")


def _tune_hashes(
    distinct_df: DataFrame, probes: int, min_cosine: float, recall: float
) -> HashesByWidth:
    """Tune one hash family for each padded vector width in the input."""
    counts = Counter()
    size_groups = distinct_df.groupBy(F.ceil(F.log2(F.size("vector"))).alias("power"))
    for _, dimension, count in size_groups.agg(
        F.max(F.size("vector")), F.count("*")
    ).collect():
        counts[padded_width(dimension)] += count
    tune_hash = partial(
        CrossPolytopeHash.tuned, probes=probes, cosine=min_cosine, recall=recall
    )
    return {
        width: tune_hash(width, count // _VECTORS_PER_BUCKET)
        for width, count in counts.items()
    }


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so products cannot overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _with_hashes(distinct_df: DataFrame, hashes: HashesByWidth) -> DataFrame:
    """Add each vector's ``length``, the hash ``codes`` of all its probes, and its ``sketch``."""

    def hash_vectors(vectors: pa.ListArray) -> list:
        lengths = vectors.value_lengths().to_numpy()
        codes = [None] * len(vectors)
        sketches = [None] * len(vectors)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            matrix = _to_scaled_matrix(vectors.take(rows))
            buckets = hashes[padded_width(length)].buckets(matrix)
            for row, row_buckets, sketch in zip(
                rows, buckets, compute_sketches(matrix), strict=True
            ):
                codes[row], sketches[row] = row_buckets.ravel(), sketch.tobytes()
        return [
            lengths,
            pa.array(codes, pa.list_(pa.int64())),
            pa.array(sketches, pa.binary()),
        ]

    schema = "length int, codes array<long>, sketch binary"
    return annotate(
        distinct_df, F.col("vector"), hash_vectors, schema, _COMPONENTS_PER_BATCH
    )


def _explode_probes(hashed_df: DataFrame, probes: int) -> DataFrame:
    """Return one ``_PROBE_SCHEMA`` row per vector and probed bucket, plus its ``sketch``."""
    exploded_df = hashed_df.select(
        "node", "length", "sketch", F.posexplode("codes").alias("probe", "code")
    )
    bucket = F.xxhash64("length", F.floor(F.col("probe") / probes), "code")
    return exploded_df.select("node", "sketch", "probe", bucket.alias("bucket"))


def _filter_by_sketch(
    batches: Iterator[pa.RecordBatch], probes: int, radius: int
) -> Iterator[pa.RecordBatch]:
    """Keep both sides of each (probe, home) sketch pair within Hamming distance ``radius``."""
    for batch, bounds in align_batches_to_tiles(batches):
        words = (
            flatten_bytes(batch["sketch"])[0]
            .view(np.uint64)
            .reshape(len(batch), -1)
            .T.copy()
        )
        is_home = batch["probe"].to_numpy() % probes == 0
        has_match = np.zeros(len(batch), bool)
        for start, stop in pairwise(bounds.tolist()):
            home_rows = np.flatnonzero(is_home[start:stop])
            distances = np.zeros((len(home_rows), stop - start), np.uint16)
            for word in words[:, start:stop]:
                distances += np.bitwise_count(word[home_rows, None] ^ word)
            is_similar = distances <= radius
            is_similar[np.arange(len(home_rows)), home_rows] = False
            has_match[start:stop] = is_similar.any(axis=0)
            has_match[start + home_rows] |= is_similar.any(axis=1)
        yield batch.select(["node", "bucket", "probe"]).filter(has_match)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], probes: int, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked vector's count of linked rows and its spanning forest root, per tile."""
    for batch, bounds in align_batches_to_tiles(batches):
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        roots = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for start, stop in pairwise(bounds.tolist()):
            if (
                stop - start > 1
                and (
                    pairs := _find_tile_links(batch[start:stop], probes, min_cosine)
                ).size
            ):
                roots[start:stop] = start + union_trees(np.arange(stop - start), pairs)
                np.add.at(
                    link_counts,
                    start + pairs.ravel(),
                    copies[start + pairs[::-1].ravel()],
                )
        is_linked = link_counts > 0
        yield pa.record_batch(
            {
                "node": nodes[is_linked],
                "parent": nodes[roots[is_linked]],
                "links": link_counts[is_linked],
            }
        )


def _find_tile_links(
    tile: pa.RecordBatch, probes: int, min_cosine: float
) -> np.ndarray:
    """Return the similar (probe, home) pairs assigned to this tile, as a 2 x n array of indices."""
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    matrix = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    tables, ranks = np.divmod(tile["probe"].to_numpy(), probes)
    home_rows = np.flatnonzero(ranks == 0)
    # Pairs within a block are counted only in that block's diagonal tile.
    sides = nodes if tile["low_block"][0] == tile["high_block"][0] else blocks
    is_similar = (
        matrix @ matrix[home_rows].T / np.outer(norms, norms[home_rows]) >= min_cosine
    )
    probe_idx, home_idx = np.nonzero(is_similar & (sides[:, None] != sides[home_rows]))
    home_idx = home_rows[home_idx]
    if len(home_idx):
        codes = tile["codes"].flatten().to_numpy().reshape(len(tile), -1, probes)
        *earlier_tables, current_table = codes.swapaxes(0, 1)[: tables[0] + 1]
        for table in earlier_tables:
            collided = probes_home_bucket(
                table[probe_idx], table[home_idx]
            ) | probes_home_bucket(table[home_idx], table[probe_idx])
            probe_idx = probe_idx[~collided]
            home_idx = home_idx[~collided]
        is_canonical = (nodes[probe_idx] < nodes[home_idx]) | ~probes_home_bucket(
            current_table[home_idx], current_table[probe_idx]
        )
        probe_idx = probe_idx[is_canonical]
        home_idx = home_idx[is_canonical]
    return np.stack([probe_idx, home_idx])
