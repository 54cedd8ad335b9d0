"""Bit-sliced Hamming comparison of 64-bit fingerprints.

Fingerprints are transposed into bit planes in blocks of 64: each word holds the same bit of every
fingerprint in the block. One XOR compares a query bit against the whole block, and the 64
distances are accumulated in bit-sliced counters with one word per binary digit.
"""

from collections.abc import Iterator

import numpy as np

from trendloom.llm.texts import sizes_to_offsets, batch_ranges

BITS = LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)
PLANES_PER_CHECK = 8
BLOCKS_PER_STEP = 1 << 14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Lane ``i`` of ``planes[bit, block]`` is that bit of fingerprint ``64 * block + i``.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    columns = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(columns, axis=1, bitorder="little").view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``i < j < stops[i]`` within Hamming ``radius``, in bounded batches."""
    planes = to_bit_planes(fingerprints)
    rows = np.flatnonzero(np.arange(len(stops)) + 1 < stops)
    first_blocks = (rows + 1) // LANES
    block_counts = (stops[rows] - 1) // LANES + 1 - first_blocks
    offsets = sizes_to_offsets(block_counts)
    for start, end in batch_ranges(offsets, BLOCKS_PER_STEP):
        row_idx = np.repeat(np.arange(start, end), block_counts[start:end])
        queries = rows[row_idx]
        blocks = (
            first_blocks[row_idx]
            + np.arange(offsets[start], offsets[end])
            - offsets[row_idx]
        )
        lane_mask = _lane_mask_from(queries + 1, blocks) & ~_lane_mask_from(
            stops[queries], blocks
        )
        active, matches = _compare_blocks(
            planes, fingerprints[queries], blocks, ~lane_mask, radius
        )
        match_idx, lanes = np.nonzero(_unpack_bits(matches))
        yield queries[active[match_idx]], blocks[active[match_idx]] * LANES + lanes


def _compare_blocks(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    excluded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of (query, block) pairs with matches within ``radius``."""
    # Initialise the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    digits = [
        np.full(len(blocks), ALL_LANES * (bias >> pos & 1)) for pos in range(width)
    ]
    active = np.arange(len(blocks))
    for bit in range(0, BITS, 2):
        a, b = (
            planes[i].take(blocks) ^ (queries >> i & 1) * ALL_LANES
            for i in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest digit; the carry propagates upwards.
        partial_sum = a ^ b
        carry = a & b | partial_sum & digits[0]
        digits[0] ^= partial_sum
        for pos in range(1, width):
            digits[pos], carry = digits[pos] ^ carry, digits[pos] & carry
        excluded = excluded | carry
        if (bit + 2) % PLANES_PER_CHECK == 0:
            candidates = np.flatnonzero(excluded != ALL_LANES)
            state = [active, queries, blocks, excluded, *digits]
            active, queries, blocks, excluded, *digits = (
                array.take(candidates) for array in state
            )
    return active, ~excluded


def _lane_mask_from(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return a mask of the lanes in each block at or after the corresponding position."""
    first_lane = np.maximum(positions - blocks * LANES, 0).astype(np.uint64)
    return np.where(first_lane < LANES, ALL_LANES << first_lane % LANES, 0)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
