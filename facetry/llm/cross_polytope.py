"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., NeurIPS 2015).

A vector is rotated and hashed to the nearest signed axis. Three rounds of random sign flips and a
fast Hadamard transform approximate a random rotation. A bucket id concatenates several such hashes,
and each vector also probes the next-closest buckets.

A *sketch* holds the sign bits of a vector's rotated components. The Hamming distance between two
sketches grows with the angle between the vectors, so it filters out most chance bucket collisions.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

SKETCH_BITS = 256

# Below this dimension the sign bits are too correlated for ``sketch_radius`` to hold.
MIN_SKETCHED_LENGTH = 16

_SKETCH_SEED = 1 << 32
_ROTATION_ROUNDS = 3
_MIN_WIDTH = 32
_TRIAL_PAIRS = 4000
_TRIAL_CELLS = 1 << 21


def padded_width(dimension: int) -> int:
    """Return the power-of-two width to which vectors of this dimension are zero-padded."""
    return max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n)."""
    width, count = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(-1, 2, count << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, count) / math.sqrt(width)


def _to_padded_columns(vectors: np.ndarray, width: int) -> np.ndarray:
    columns = np.zeros((width, len(vectors)), np.float32)
    columns[: vectors.shape[1]] = vectors.T
    return columns


def _rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    for _ in range(_ROTATION_ROUNDS):
        columns = hadamard_transform(
            columns * rng.choice(np.float32([-1, 1]), (len(columns), 1))
        )
    return columns


def compute_sketches(vectors: np.ndarray) -> np.ndarray:
    """Return one row of packed sign bits per vector, using rotations that no hash table uses.

    Low-dimensional vectors all get the same all-zero sketch, which filters out no pairs.
    """
    if vectors.shape[1] < MIN_SKETCHED_LENGTH:
        return np.zeros((len(vectors), SKETCH_BITS // 8), np.uint8)
    columns = _to_padded_columns(vectors, padded_width(vectors.shape[1]))
    rng = np.random.default_rng(_SKETCH_SEED)
    rotated = np.vstack(
        [_rotate(columns, rng) for _ in range(0, SKETCH_BITS, len(columns))]
    )
    return np.ascontiguousarray(np.packbits(rotated[:SKETCH_BITS].T > 0, axis=1))


def sketch_radius(cosine: float, miss_rate: float) -> int:
    """Return the Hamming distance that at most ``miss_rate`` of pairs at ``cosine`` exceed."""
    flip_prob = math.acos(cosine) / math.pi
    tail_prob = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (SKETCH_BITS - bits)
        )
        if tail_prob > miss_rate:
            return bits
    return 0


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash tables of 2 ** ``bits`` buckets each. Hashing is deterministic across executors."""

    width: int
    bits: int
    probes: int
    tables: int

    @classmethod
    def tuned(
        cls, width: int, min_buckets: int, probes: int, cosine: float, recall: float
    ) -> Self:
        """Create a hash with enough tables to reach ``recall`` for pairs at exactly ``cosine``.

        Single-table recall is estimated on random pairs. More similar pairs have higher recall.
        """
        single_table = cls(
            width, max(width.bit_length(), min_buckets.bit_length()), probes, 1
        )
        trials = min(_TRIAL_PAIRS, max(16, _TRIAL_CELLS // width))
        left, orthogonal = np.random.default_rng(0).standard_normal((2, trials, width))
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        orthogonal -= left * np.vecdot(left, orthogonal)[:, None]
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        left_buckets = single_table.buckets(left)[:, 0]
        right_buckets = single_table.buckets(right)[:, 0]
        misses = np.sum(
            ~probes_home_bucket(left_buckets, right_buckets)
            & ~probes_home_bucket(right_buckets, left_buckets)
        )
        num_tables = math.log(1 - recall) / math.log((misses + 1) / (trials + 2))
        return replace(single_table, tables=math.ceil(num_tables))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the home bucket, followed by the other probed buckets, per vector and table."""
        columns = _to_padded_columns(vectors, self.width)
        return np.stack([self._probed(columns, n) for n in range(self.tables)], axis=1)

    def _probed(self, columns: np.ndarray, table_index: int) -> np.ndarray:
        """Beam-search the lowest-cost vertex combinations, adding one polytope at a time."""
        count = columns.shape[1]
        polytope_bits = self.width.bit_length()
        rng = np.random.default_rng(table_index)
        codes = np.zeros((count, 1), np.int64)
        costs = np.zeros((count, 1), np.float32)
        for used_bits in range(0, self.bits, polytope_bits):
            bits = min(polytope_bits, self.bits - used_bits)
            rotated = _rotate(columns, rng)
            vertices, gaps = self._nearest_vertices(rotated[: 1 << (bits - 1)].T)
            codes = (codes[:, :, None] << bits | vertices[:, None]).reshape(count, -1)
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(count, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return codes

    def _nearest_vertices(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest signed axes and their projection gaps to the nearest one."""
        projections = np.hstack([points, -points])
        rows = np.arange(len(points))
        vertices, top_projections = [], []
        for _ in range(min(self.probes, projections.shape[1])):
            vertices.append(projections.argmax(axis=1))
            top_projections.append(projections[rows, vertices[-1]])
            projections[rows, vertices[-1]] = -np.inf
        return np.column_stack(vertices), top_projections[0][:, None] - np.column_stack(
            top_projections
        )


def probes_home_bucket(
    query_buckets: np.ndarray, candidate_buckets: np.ndarray
) -> np.ndarray:
    """Return, for each pair in one table, whether the query probes the candidate's home bucket."""
    return (query_buckets == candidate_buckets[:, :1]).any(axis=1)
