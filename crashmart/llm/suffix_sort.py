"""Depth-limited suffix array construction using most-significant-digit (MSD) radix sort."""

import numpy as np

from crashmart.llm.arrays import mark_run_starts

# A digit and its group id fit in one 64-bit sort key.
_DIGIT_BYTES = 4


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes, within runs of equal ``buckets``.

    Returns the sort order, as indices into ``starts``, and a mask of the group starts in that order. Suffixes in
    a group share a bucket and their first ``depth`` bytes, and the sort is stable. Each pass refines the groups
    by one more digit, and single-suffix groups are skipped in later passes.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digits = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
    order = np.arange(len(starts))
    is_group_start = mark_run_starts(buckets)
    tied = np.arange(len(starts))
    for offset in range(0, depth, _DIGIT_BYTES):
        is_start = is_group_start[tied]
        tied = tied[~(is_start & np.roll(is_start, -1))]
        if not len(tied):
            break
        suffixes = order[tied]
        excess_bits = 8 * max(0, offset + _DIGIT_BYTES - depth)
        keys = (np.cumsum(is_group_start[tied]) << 32) | (
            digits[starts[suffixes] + offset] >> excess_bits
        )
        key_order = np.argsort(keys, kind="stable")
        order[tied] = suffixes[key_order]
        is_group_start[tied] = mark_run_starts(keys[key_order])
    return order, is_group_start
