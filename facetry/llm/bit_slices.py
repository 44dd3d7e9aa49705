"""Bit-sliced Hamming distances between 64-bit fingerprints, computed 64 at a time.

Fingerprints are transposed into bit planes: word w of plane p holds bit p of the w-th block of 64
fingerprints. Comparing a query with a block then needs only bitwise operations. The 64 distances
accumulate in a bit-sliced counter, and a block is pruned once they all exceed the radius.
"""

from collections.abc import Iterator

import numpy as np

from facetry.llm.arrays import batch_slices, concat_ranges

_LANES = 64
_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 1 << 14
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def find_near_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield (2, n) batches of index pairs i < j < ``ends[i]`` within the Hamming ``radius``."""
    bit_matrix = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES))).T
    planes = np.ascontiguousarray(
        np.packbits(bit_matrix, axis=1, bitorder="little")
    ).view("<u8")
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(
        ends > starts, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    for batch_slice in batch_slices(block_counts, _BLOCKS_PER_BATCH):
        queries = np.repeat(starts[batch_slice] - 1, block_counts[batch_slice])
        blocks = concat_ranges(starts[batch_slice] // _LANES, block_counts[batch_slice])
        before_end_mask, before_start_mask = (
            _LOW_LANE_MASKS[np.clip(bounds[queries] - _LANES * blocks, 0, _LANES)]
            for bounds in (ends, starts)
        )
        masks = before_end_mask & ~before_start_mask
        indices, match_masks = _find_near_lanes(
            planes, fingerprints[queries], blocks, masks, radius
        )
        matches, lanes = np.nonzero(unpack_bits(match_masks))
        matches = indices[matches]
        yield np.stack([queries[matches], _LANES * blocks[matches] + lanes])


def _find_near_lanes(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of (query, block) pairs with a match within the radius.

    Only lanes set in ``masks`` are considered. The counters are initialized so that they overflow
    as soon as the distance exceeds the radius.
    """
    counter_width = max(1, radius.bit_length())
    initial_count = (1 << counter_width) - 1 - radius
    counter_bits = np.outer(
        unpack_bits(np.array([initial_count]))[0, :counter_width], masks
    )
    indices = np.arange(len(queries))
    for first_plane in range(0, len(planes), _PLANES_PER_CHECK):
        for plane in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[bit][blocks] ^ -(queries >> bit & 1)
                for bit in (plane, plane + 1)
            )
            # Add two planes at once with a carry-save adder; only the carry propagates upward.
            partial_sum = diff_a ^ diff_b
            carry = diff_a & diff_b | partial_sum & counter_bits[0]
            counter_bits[0] ^= partial_sum
            for counter_bit in counter_bits[1:]:
                counter_bit ^= carry
                carry &= ~counter_bit
            masks = masks & ~carry
        active = np.flatnonzero(masks)
        indices, queries, blocks, masks = (
            indices[active],
            queries[active],
            blocks[active],
            masks[active],
        )
        counter_bits = counter_bits[:, active]
    return indices, masks
