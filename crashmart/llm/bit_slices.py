"""Bit-sliced Hamming search: each machine word updates the distances from one query to 64 fingerprints."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from crashmart.llm.arrays import lengths_to_offsets, concat_ranges, mark_run_starts

BITS = 64

_ALL_LANES_MASK = np.uint64(2**BITS - 1)
# After each group of this many planes, prune the blocks in which every lane exceeds the radius.
_PLANES_PER_CHECK = 8
_BLOCKS_IN_MEMORY = 2**15


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose blocks of 64 fingerprints: lane ``j`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 * k + j``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    return np.ascontiguousarray(
        np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each unsigned word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < ends[i]`` with a Hamming distance of at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    queries = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
    first_blocks = (queries + 1) // BITS
    block_counts = (ends[queries] - 1) // BITS - first_blocks + 1
    batch_starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(block_counts)[:-1] // _BLOCKS_IN_MEMORY)
    )
    for batch in (slice(*bounds) for bounds in pairwise([*batch_starts, len(queries)])):
        query = np.repeat(queries[batch], block_counts[batch])
        block = concat_ranges(first_blocks[batch], block_counts[batch])
        lanes_before = np.maximum(query + 1 - block * BITS, 0).astype(np.uint64)
        lanes_after = np.maximum((block + 1) * BITS - ends[query], 0).astype(np.uint64)
        lane_masks = (_ALL_LANES_MASK << lanes_before) & (
            _ALL_LANES_MASK >> lanes_after
        )
        match_indices, lane_masks = _match_within_radius(
            planes, fingerprints[query], block, lane_masks, radius
        )
        rows, lanes = np.nonzero(unpack_bits(lane_masks))
        yield query[match_indices[rows]], block[match_indices[rows]] * BITS + lanes


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block, returning the matching indices and lane masks.

    Each lane has a mismatch counter whose bits are stored in separate words. The counter is initialized to
    overflow on the first mismatch beyond the radius. A carry-save adder processes two planes at a time.
    """
    counter_bits = max(1, radius.bit_length())
    initial_count = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(blocks)), np.uint64)
    counters[
        [
            bit_index
            for bit_index in range(counter_bits)
            if initial_count >> bit_index & 1
        ]
    ] = _ALL_LANES_MASK
    candidates = np.arange(len(blocks))
    for plane in range(0, BITS, 2):
        x, y = (
            planes[bit][blocks] ^ ((queries >> bit & 1) * _ALL_LANES_MASK)
            for bit in (plane, plane + 1)
        )
        partial_sum = x ^ y
        carry = (x & y) | (counters[0] & partial_sum)
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            counter ^= carry
            carry &= ~counter
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            candidates, queries, blocks, lane_masks = (
                candidates[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = counters[:, active]
    return candidates, lane_masks
