"""Word-level tokenization cache for tokenizers whose tokens never cross known word boundaries."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crashmart.llm import arrays

ID_BYTES = 4

_WORDS_PER_CALL = 4096


class WordCache:
    """Cache of words and their uint32 token ids from ``encode``, limited to about ``capacity_bytes``.

    Words and ids are stored in two Arrow arrays, so lookups are vectorized and avoid a per-word Python loop.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], Sequence[Sequence[int]]],
        capacity_bytes: int = 40 * 2**20,
    ) -> None:
        self._encode = encode
        self._capacity_bytes = capacity_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets for UTF-8 texts. ``is_word_start`` marks each word's first byte."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, words = arrays.dictionary_encode(
            arrays.build_binary_array(data, boundaries)
        )
        ids, word_offsets = arrays.unpack_binary_array(self._look_up(words).take(codes))
        return (
            ids.view("<u4"),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_BYTES,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._capacity_bytes:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = (
            self._packed_ids(new_words[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        encoded = self._encode(words.cast(pa.string()))
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return arrays.build_binary_array(ids.view(np.uint8), ID_BYTES * offsets)
