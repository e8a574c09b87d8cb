"""An interpolated Kneser-Ney character model (Chen and Goodman 1998), stored in sorted arrays of hashes.

Each n-gram is packed into an unsigned 64-bit integer: 16 bits per symbol, with the last symbol in the lowest bits.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from crashmart.llm.arrays import lag_within_segments, hash_uint64

ORDER = 4
SYMBOL_BITS = 16


def extract_ngrams(
    symbols: np.ndarray, offsets: np.ndarray, padding: int
) -> np.ndarray:
    """Return the n-gram ending at each symbol, left-padding each text with ``padding``."""
    windows = np.empty((len(symbols), ORDER), "<u2")
    for lag in range(ORDER):
        windows[:, lag] = symbols
        symbols = lag_within_segments(symbols, offsets, padding)
    return windows.view("<u8").ravel()


def estimate_discount(num_singletons: int, num_doubletons: int) -> float:
    """Estimate the absolute discount for one order from the number of n-grams seen exactly once and twice."""
    return (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)


@dataclass(frozen=True)
class SortedNgramMap:
    """A read-only map from n-grams to floats with binary search lookup. Uses 12 bytes per entry and no pointers."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> Self:
        """Build a map from a non-empty array of distinct n-grams and their values."""
        hashes = hash_uint64(ngrams)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each n-gram, or ``default`` if it is missing."""
        hashes = hash_uint64(ngrams)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """An in-memory model of ``discounted`` n-gram probabilities and context backoff weights (``left_over``).

    Both fields hold one map per order, starting with unigrams.
    """

    discounted: tuple[SortedNgramMap, ...]
    left_over: tuple[SortedNgramMap, ...]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Fit the model from distinct highest-order n-grams and their counts.

        Lower orders use continuation counts (the number of distinct preceding symbols) instead of frequencies.
        """
        discounted_probs, backoff_weights = [], []
        for order in range(ORDER, 0, -1):
            discount = estimate_discount(
                np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
            )
            contexts, context_ids, num_successors = np.unique(
                ngrams >> SYMBOL_BITS, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, counts)
            discounted_probs.append(
                SortedNgramMap.of(ngrams, (counts - discount) / totals[context_ids])
            )
            backoff_weights.append(
                SortedNgramMap.of(contexts, discount * num_successors / totals)
            )
            ngrams, counts = np.unique(
                _ngram_suffix(ngrams, order - 1), return_counts=True
            )
        return cls(tuple(reversed(discounted_probs)), tuple(reversed(backoff_weights)))

    def surprise(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last symbol given its context."""
        probs = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(
            zip(self.discounted, self.left_over, strict=True), 1
        ):
            suffixes = _ngram_suffix(ngrams, order)
            probs = (
                discounted_probs.get(suffixes, 0.0)
                + backoff_weights.get(suffixes >> SYMBOL_BITS, 1.0) * probs
            )
        return -np.log2(probs)


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (SYMBOL_BITS * length) - 1)
