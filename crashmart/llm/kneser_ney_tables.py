"""DataFrame-backed version of :mod:`crashmart.llm.kneser_ney` for models that do not fit in executor memory.

Discounts, context totals and continuation counts are computed from the full counts. Executors cache the surprisal
of the most frequent n-grams and the rest are scored with joins, so results do not depend on the cache size.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    log2,
    map_from_entries,
    shiftrightunsigned,
    struct,
    transform,
)

from crashmart.llm.kneser_ney import ORDER, SYMBOL_BITS, estimate_discount
from crashmart.operators.ordering import add_row_number
from crashmart.sources.workspace import checkpoint


@dataclass(frozen=True)
class FrequentNgrams:
    """An in-memory surprisal cache for the most frequent n-grams.

    ``grams`` holds the n-grams as sorted signed integers. ``bits`` has one row of surprisals per language, with a
    trailing zero for cache misses.
    """

    grams: np.ndarray
    bits: np.ndarray

    def places(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram, or -1 if it is not cached."""
        start, end = (
            np.searchsorted(self.grams, ngrams.view(np.int64), side)
            for side in ("left", "right")
        )
        return np.where(start < end, start, -1)


@dataclass(frozen=True)
class KneserNeyTables:
    """Distributed Kneser-Ney models, one for each of the sorted ``languages``.

    ``counts`` holds one DataFrame per order, starting with unigrams, with columns ``place`` (language index),
    ``gram``, ``n`` (count) and ``discount``.
    """

    languages: list[str]
    counts: tuple[DataFrame, ...]
    frequent: FrequentNgrams

    @classmethod
    def from_counts(cls, counts: DataFrame, cache_size: int) -> Self:
        """Fit the models from counts ``n`` per ``lang`` and ``gram``, caching up to ``cache_size`` surprisals."""
        languages = sorted(
            row.lang for row in counts.select("lang").distinct().collect()
        )
        lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
        counts, counts_by_order = (
            counts.select(lang_index.alias("place"), "gram", "n"),
            (),
        )
        for order in range(ORDER, 0, -1):
            counts = checkpoint(counts)
            count_of_counts = counts.groupBy("place").agg(
                expr("count_if(n = 1)"), expr("count_if(n = 2)")
            )
            discounts = lit(
                [
                    estimate_discount(n1, n2)
                    for _, n1, n2 in sorted(count_of_counts.collect())
                ]
            )
            counts_by_order = (
                counts.withColumn("discount", discounts[col("place")]),
                *counts_by_order,
            )
            counts = counts.groupBy(
                "place", _ngram_suffix(order - 1).alias("gram")
            ).agg(count("*").alias("n"))
        return cls(
            languages,
            counts_by_order,
            _collect_frequent_ngrams(
                counts_by_order, len(languages), cache_size // len(languages)
            ),
        )

    def surprise(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct ``gram`` with the per-language surprisal of its last symbol as ``bits``."""
        return _compute_surprisal(ngrams, self.counts, len(self.languages))


def _collect_frequent_ngrams(
    counts: tuple[DataFrame, ...], num_languages: int, top_k: int
) -> FrequentNgrams:
    totals = counts[-1].groupBy("gram").agg(F.sum("n").alias("n"))
    top_ngrams = add_row_number(totals, [], [desc("n"), "gram"], "rank").filter(
        col("rank") <= top_k
    )
    table = (
        _compute_surprisal(top_ngrams, counts, num_languages).toArrow().sort_by("gram")
    )
    bits = np.zeros((num_languages, len(table) + 1))
    bits[:, :-1] = (
        table["bits"].combine_chunks().flatten().to_numpy().reshape(-1, num_languages).T
    )
    return FrequentNgrams(table["gram"].to_numpy(), bits)


def _compute_surprisal(
    ngrams: DataFrame, counts: tuple[DataFrame, ...], num_languages: int
) -> DataFrame:
    probs = _compute_probabilities(
        checkpoint(ngrams.select("gram").distinct()), counts, num_languages
    )
    return probs.select(
        "gram", transform("chances", lambda prob: -log2(prob)).alias("bits")
    )


def _compute_probabilities(
    ngrams: DataFrame, counts: tuple[DataFrame, ...], num_languages: int
) -> DataFrame:
    """Compute per-language probabilities (``chances``) for distinct n-grams of the highest order in ``counts``.

    The alphabet size bounds how many n-grams share a context or suffix, so these joins have no hot keys.
    Discounted probabilities and backoff weights are rounded to single precision to match the in-memory model.
    """
    if not counts:
        return ngrams.withColumn(
            "chances", array_repeat(lit(2.0**-SYMBOL_BITS), num_languages)
        )

    def build_language_map(
        df: DataFrame, key: str, value_expr: str, output_column: str
    ) -> DataFrame:
        entries = collect_list(struct("place", expr(value_expr)))
        return (
            df.groupBy(key)
            .agg(map_from_entries(entries).alias(output_column))
            .hint("merge")
        )

    def interpolate(lower_order_prob: Column, lang_index: Column) -> Column:
        sums = col("sums")[lang_index]
        discounted_prob, backoff_weight = (
            (n / sums.total).cast("float")
            for n in (col("kept")[lang_index], sums.taken)
        )
        return (
            coalesce(discounted_prob, lit(0.0))
            + coalesce(backoff_weight, lit(1.0)) * lower_order_prob
        )

    context = shiftrightunsigned("gram", SYMBOL_BITS).alias("context")
    suffix = _ngram_suffix(len(counts) - 1)
    agg_exprs = expr("sum(n) AS total"), expr("max(discount) * count(*) AS taken")
    context_totals = counts[-1].groupBy("place", context).agg(*agg_exprs)
    lower_order_probs = _compute_probabilities(
        ngrams.select(suffix.alias("gram")).distinct(), counts[:-1], num_languages
    )
    return (
        ngrams.join(
            build_language_map(counts[-1], "gram", "n - discount", "kept"),
            "gram",
            "left",
        )
        .select("*", context, suffix.alias("ending"))
        .join(
            build_language_map(
                context_totals, "context", "struct(total, taken)", "sums"
            ),
            "context",
            "left",
        )
        .join(lower_order_probs.toDF("ending", "lower").hint("merge"), "ending")
        .select("gram", transform("lower", interpolate).alias("chances"))
    )


def _ngram_suffix(length: int) -> Column:
    return col("gram").bitwiseAND(2 ** (SYMBOL_BITS * length) - 1)
