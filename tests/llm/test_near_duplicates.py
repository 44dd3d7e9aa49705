import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from facetry.llm import embedding_dedup
from facetry.llm.bit_slices import find_near_pairs
from facetry.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    probes_home_bucket,
    sketch_radius,
    compute_sketches,
)
from facetry.llm.embedding_dedup import group_similar_embeddings
from facetry.llm.simhash import bucket_masks, deduplicate_by_simhash, simhash_groups
from facetry.llm.tiles import in_tiles
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import to_multiset, make_df, settings

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}


def reference_component_ids(ids, adjacency):
    labels = np.array(
        [np.inf if node_id is None else node_id for node_id in ids], float
    )
    while (
        (
            min_neighbour_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1
            )
        )
        < labels
    ).any():
        labels = np.minimum(labels, min_neighbour_labels)
    return [None if label == np.inf else int(label) for label in labels]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(bool(words), len(words) - 2))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_near_duplicate_chains():
    """Build chains of near-duplicate documents, each differing from the previous by one word."""
    rng, texts = random.Random(3), []
    for chain_length in (2, 5, 30, 120):
        words = random_text(rng, 150).split()
        for _ in range(chain_length):
            words[rng.randrange(len(words))] = random_text(rng, 1)
            texts.append(" ".join(words))
    texts += [
        texts[0].upper(),
        "two Words",
        "two\twords",
        *EDGE_CASE_TEXTS,
        "la di " * 40_000,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, "same id, other text"),
        (None, "no id at all"),
    ]


@pytest.mark.parametrize("block_size", [2048, 8])
def test_simhash_groups_match_brute_force(spark, as_if_large, block_size):
    rows = make_near_duplicate_chains()
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    adjacency = np.array(
        [
            [(left ^ right).bit_count() <= 3 for left in fingerprints]
            for right in fingerprints
        ]
    )
    group_ids = reference_component_ids(ids, adjacency)
    expected = zip(ids, map("{:016x}".format, fingerprints), group_ids, strict=True)
    with settings(spark, SMALL_BATCH_SETTINGS):
        assert to_multiset(
            simhash_groups(documents(spark, rows), block_size=block_size)
        ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    first = "a b c d"
    second = "e f g h"
    third = "i j k l"
    rows = [
        (4, first),
        (4, first),
        (7, first),
        (None, first),
        (4, second),
        *[(None, third)] * 2,
    ]
    deduplicated_df = deduplicate_by_simhash(
        documents(spark, [*rows, (8, None), (9, " ")])
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        [(4, first), (4, second), (None, third), (8, None)]
    )


@given(st.integers(0, 200), st.integers(0, 9), st.integers(1, 150))
def test_bit_sliced_distances_match_popcounts(count, radius, bucket_size):
    rng = np.random.default_rng(count)
    fingerprints = np.bitwise_or.reduce(rng.integers(0, 2**64, (4, count), np.uint64))
    bucket_ends = np.minimum(count, (np.arange(count) // bucket_size + 1) * bucket_size)
    actual = [
        tuple(pair)
        for pairs in find_near_pairs(fingerprints, bucket_ends, radius)
        for pair in pairs.T
    ]
    assert sorted(actual) == [
        (i, j)
        for i in range(count)
        for j in range(i + 1, bucket_ends[i])
        if int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@given(st.sampled_from([10, 10**8, 10**11]), st.sets(st.integers(0, 63), max_size=3))
def test_near_fingerprints_share_a_bucket_at_any_corpus_size(corpus_size, flipped_bits):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(mask & difference == 0 for mask in bucket_masks(corpus_size, 3, 2048))


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_similarity(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(orthogonal - vectors * np.vecdot(vectors, orthogonal)[:, None])
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("block_size", [512, 16])
def test_embedding_groups_match_brute_force(spark, as_if_large, block_size):
    rng = np.random.default_rng(1)
    base = unit(rng.standard_normal((120, 50)))
    near_duplicates = make_vectors_with_similarity(rng, base[:30], 0.905)
    dense_cluster = make_vectors_with_similarity(rng, base[[40] * 70], 0.95)
    below_threshold = make_vectors_with_similarity(rng, base[50:80], 0.899)
    chained = make_vectors_with_similarity(rng, near_duplicates, 0.93)
    copies = [near_duplicates[[0] * 25], 3 * near_duplicates]
    matrix = rng.permutation(
        np.vstack(
            [base, near_duplicates, dense_cluster, below_threshold, chained, *copies]
        )
    )
    adjacency = unit(matrix) @ unit(matrix).T >= 0.9
    ids = list(range(len(matrix)))
    group_ids = reference_component_ids(ids, adjacency)
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            group_ids[vec_id],
            group_ids[vec_id] == vec_id,
        )
        for vec_id in ids
    ]
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, zip(ids, matrix.tolist(), strict=True)
    ).repartition(3)
    with settings(spark, SMALL_BATCH_SETTINGS):
        result = group_similar_embeddings(
            vectors_df, recall=0.99999, block_size=block_size
        )
        assert to_multiset(result) == to_multiset(expected)


def test_invalid_vectors_form_singleton_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (20, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (None, [1.0, -1.0]),
    ]
    mixed_dimension_rows = [
        (21, [1.0, 1.0, 0.0]),
        (22, [1.0] * 700),
        (23, [1.0] * 699 + [0.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, *mixed_dimension_rows]
    result = group_similar_embeddings(make_df(spark, VECTOR_SCHEMA, rows))
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), None, 21]
    ]
    expected_linked = [
        *[(20, 2, 20, True)] * 2,
        (None, 2, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert to_multiset(result) == to_multiset(expected_singletons + expected_linked)


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(4 * hadamard_transform(np.eye(16)), expected)


@pytest.mark.parametrize("buckets", [10, 10**4, 10**8])
def test_meets_recall_target_at_threshold_for_any_bucket_count(buckets):
    hash_family = CrossPolytopeHash.tuned(
        64, buckets, probes=4, cosine=0.9, recall=0.99
    )
    rng = np.random.default_rng(buckets)
    base = unit(rng.standard_normal((1500, 64)) ** 3)
    base_buckets = hash_family.buckets(base)
    neighbour_buckets = hash_family.buckets(
        make_vectors_with_similarity(rng, base, 0.9)
    )
    tables = zip(
        base_buckets.swapaxes(0, 1), neighbour_buckets.swapaxes(0, 1), strict=True
    )
    collisions = [
        probes_home_bucket(left, right) | probes_home_bucket(right, left)
        for left, right in tables
    ]
    assert np.any(collisions, axis=0).mean() > 0.98


@pytest.mark.parametrize(
    ("dimension", "far_share"), [(3, 1), (16, 0), (64, 0), (700, 0)]
)
def test_sketches_keep_near_pairs_and_prune_far_pairs_except_in_low_dimensions(
    dimension, far_share
):
    rng = np.random.default_rng(dimension)
    base = unit(rng.standard_normal((4000, dimension)) ** 3)

    def compute_pass_rate(cosine):
        differences = compute_sketches(base) ^ compute_sketches(
            make_vectors_with_similarity(rng, base, cosine)
        )
        return np.mean(
            np.bitwise_count(differences).sum(axis=1) <= sketch_radius(0.9, 0.01)
        )

    assert compute_pass_rate(0.9) >= 0.99
    assert compute_pass_rate(0.5) == pytest.approx(far_share, abs=0.001)


def test_shuffles_only_vectors_with_candidate_matches(spark, monkeypatch):
    rng = np.random.default_rng(5)
    shuffled_vector_counts = []
    base = unit(rng.standard_normal((2000, 64)))
    matrix = np.vstack([base, make_vectors_with_similarity(rng, base[:10], 0.95)])

    def in_tiles_spy(members, block_size):
        if "vector" in members.columns:
            shuffled_vector_counts.append(members.select("node").distinct().count())
        return in_tiles(members, block_size)

    monkeypatch.setattr(embedding_dedup, "in_tiles", in_tiles_spy)
    result = group_similar_embeddings(
        make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    )
    assert (result.filter("n_links = 1").count(), shuffled_vector_counts) == (20, [20])


def test_tile_size_is_bounded_for_large_buckets(spark):
    members = spark.range(3000).select(
        F.col("id").alias("node"), F.lit(7).alias("bucket")
    )
    tile_sizes = in_tiles(members, 100).groupBy("low_block", "high_block").count()
    assert tile_sizes.agg(F.max("count")).first()[0] < 300
