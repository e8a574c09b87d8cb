"""NumPy views of Arrow batches, for code that runs on executors.

Values from multiple texts are concatenated in one flat array. ``offsets`` has one more entry than there are
texts, and text ``i`` corresponds to the segment ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd number nearest to 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words in a block of texts, dictionary-encoded as indices into the block's ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment. Empty segments sum to zero."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(is_nonempty), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def lag_within_segments(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one position within each segment, using ``fill_value`` for the first element."""
    lagged = np.empty_like(values)
    lagged[1:] = values[:-1]
    lagged[offsets[offsets < len(values)]] = fill_value
    return lagged


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning the indices and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a collision-free hash to unsigned 64-bit values."""
    hashes = values * _GOLDEN_RATIO
    hashes ^= hashes >> np.uint64(29)
    return hashes


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, without copying the bytes."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`unpack_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def unpack_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets, treating null lists as empty. Inverse of :func:`build_list_array`."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array with one field per named array."""
    return pa.record_batch(fields).to_struct_array()


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a string array into Unicode code points and their offsets."""
    data, _ = unpack_binary_array(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into non-empty words on ASCII whitespace (space, and tab through carriage return)."""
    parts, offsets = unpack_list_array(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(parts).to_numpy() > 0
    codes, vocabulary = dictionary_encode(parts)
    return TokenizedTexts(
        codes[is_word], lengths_to_offsets(sum_segments(is_word, offsets)), vocabulary
    )


def iter_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Split texts into consecutive blocks, each exceeding ``block_bytes`` by at most the size of its last text."""
    _, offsets = unpack_binary_array(texts)
    block_starts = np.flatnonzero(mark_run_starts(offsets[:-1] // block_bytes))
    return (
        texts[start:end] for start, end in pairwise([0, *block_starts[1:], len(texts)])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key`` so that no group spans batches. The caller must bound group size."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
