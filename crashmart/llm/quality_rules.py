"""Rule-based quality filtering with adaptive thresholds per language and source.

Typical values vary by group: German has longer words than English, and code has more symbols than news. Each signal
is therefore sketched per language and source, and a document fails when it lies far outside the interquartile range
(IQR) of its group. Quartiles are robust to a minority of low-quality documents, and unlike a fixed percentile
cutoff, IQR thresholds remove nothing from a clean group.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from crashmart.functions.names import as_column
from crashmart.llm import arrays
from crashmart.llm.documents import map_texts, with_struct_fields
from crashmart.llm.quantile_sketch import merge, estimate_quantiles, sketch
from crashmart.operators.joins import lookup

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Grouping levels, from the most specific to the whole corpus.
_SCOPES = (("lang", "source"), ("lang",), ())
_GROUP_COLUMNS = ("scope", "lang", "source")


class QualitySignal(NamedTuple):
    """A ratio of two counts, checked against its group's upper threshold and optionally a lower threshold.

    ``slack`` is the minimum margin between a threshold and its quartile. It matters when most documents have the
    same value.
    """

    count: str
    per: str
    slack: float
    has_lower_fence: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 1.5, has_lower_fence=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.1),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.25),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.5),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.3),
}


def with_text_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the :data:`COUNT_COLUMNS`, all zero for null or empty text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>`` and ``n_capitals``
    the letters A to Z. ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in any trigram that repeats within the text, including its first occurrence.
    """
    fields = ", ".join(f"{name}: BIGINT" for name in COUNT_COLUMNS)
    return with_struct_fields(
        docs, map_texts(text_column, _compute_text_counts, f"STRUCT<{fields}>", 2**18)
    )


def sketch_signals(
    docs_with_counts: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    *,
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Build one quantile sketch per ``lang``, ``source`` and ``signal``. Documents without words have no signals.

    Sketches from multiple batches can be stored and their union passed to :func:`compute_adaptive_thresholds`.
    """
    values = create_map(
        *(
            item
            for name, signal in signals.items()
            for item in (lit(name), _signal_ratio(signal))
        )
    )
    signals_df = docs_with_counts.select(
        *_group_keys(language_column, source_column),
        explode(values).alias("signal", "value"),
    )
    return sketch(signals_df, ["lang", "source", "signal"], col("value"))


def compute_adaptive_thresholds(
    sketches: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    *,
    iqr_multiplier: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute the ``low_<signal>`` and ``high_<signal>`` thresholds for each group.

    ``scope`` is 0 for a source within a language, 1 for a language and 2 for the corpus; sketches for the broader
    scopes are rolled up from scope 0. Except for the corpus, a group needs at least ``min_documents`` to get
    thresholds. Each threshold lies ``iqr_multiplier`` IQRs beyond its quartile, or the signal's ``slack`` if larger.
    """
    merged = merge(
        sketches.select(_explode_scopes(), "signal", "bucket", "n"),
        [*_GROUP_COLUMNS, "signal"],
    )
    quartiles = estimate_quantiles(
        merged, [*_GROUP_COLUMNS, "signal"], {"lower": 0.25, "upper": 0.75}
    )
    threshold_exprs = []
    for name, signal in signals.items():
        margin = greatest(
            iqr_multiplier * (col("upper") - col("lower")), lit(signal.slack)
        )
        low = col("lower") - margin if signal.has_lower_fence else 0.0
        high = col("upper") + margin
        for side, threshold in (("low", low), ("high", high)):
            threshold_exprs.append(
                F.max(when(col("signal") == name, threshold)).alias(f"{side}_{name}")
            )
    eligible_groups = quartiles.filter(
        (col("n") >= min_documents) | (col("scope") == len(_SCOPES) - 1)
    )
    return eligible_groups.groupBy(*_GROUP_COLUMNS).agg(*threshold_exprs)


def apply_quality_rules(
    docs_with_counts: DataFrame,
    thresholds: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Join each document to the most specific thresholds available for it and add three result columns.

    ``base_failed`` flags too few words or too many repeated words regardless of group, which includes all null or
    empty texts. ``failed_signals`` lists the signals outside their thresholds; bounds are inclusive. ``kept`` is true
    when neither check fails. A null language or source forms its own group, and duplicate rows each count.
    """
    rows = docs_with_counts.select(
        struct("*").alias("row"),
        *COUNT_COLUMNS,
        *_group_keys(language_column, source_column),
    )
    groups = (
        rows.select("lang", "source")
        .distinct()
        .select(struct("lang", "source").alias("own"), _explode_scopes())
    )
    most_specific = min_by(
        struct(*thresholds.drop(*_GROUP_COLUMNS).columns), "scope"
    ).alias("fences")
    group_thresholds = (
        lookup(groups, thresholds, _GROUP_COLUMNS, nulls_match=True)
        .groupBy("own")
        .agg(most_specific)
    )
    joined = lookup(
        rows,
        group_thresholds.select("own.*", "fences.*"),
        ["lang", "source"],
        "left",
        nulls_match=True,
    )

    def flag_outlier(name: str) -> Column:
        return when(
            ~_signal_ratio(signals[name]).between(
                col(f"low_{name}"), col(f"high_{name}")
            ),
            name,
        )

    base_failed = expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    failed_signals = array_compact(array(*map(flag_outlier, signals)))
    row = (
        col("row")
        .withField("base_failed", base_failed)
        .withField("failed_signals", failed_signals)
    )
    return joined.select(
        row.withField("kept", ~base_failed & (size(failed_signals) == 0)).alias("row")
    ).select("row.*")


def _signal_ratio(signal: QualitySignal) -> Column:
    return try_divide(signal.count, signal.per)


def _group_keys(language_column: str, source_column: str) -> tuple[Column, Column]:
    language, source = (
        as_column(name).cast("string") for name in (language_column, source_column)
    )
    return language.alias("lang"), source.alias("source")


def _explode_scopes() -> Column:
    """Return a generator expression that expands ``lang`` and ``source`` into :data:`_GROUP_COLUMNS` for each scope."""

    def build_group_key(scope: int) -> Column:
        columns = (
            when(lit(name in _SCOPES[scope]), col(name)).alias(name)
            for name in _SCOPES[0]
        )
        return struct(lit(scope).alias("scope"), *columns)

    return inline(array(*map(build_group_key, range(len(_SCOPES)))))


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.unpack_binary_array(texts)
    words = arrays.tokenize_words(texts)
    lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return arrays.build_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=arrays.sum_segments(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
        ),
        n_symbols=arrays.sum_segments(_IS_SYMBOL[data], offsets),
        n_dup_lines=np.array(
            [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines], np.int64
        ),
        n_repeat_words=arrays.sum_segments(_in_repeated_trigram(words), words.offsets),
        n_lines=np.array([len(doc_lines) for doc_lines in lines], np.int64),
        n_capitals=arrays.sum_segments(
            (data >= ord("A")) & (data <= ord("Z")), offsets
        ),
    )


def _in_repeated_trigram(words: arrays.TokenizedTexts) -> np.ndarray:
    """Return a boolean mask of the words that belong to a repeated trigram.

    Trigrams are dictionary-encoded one word at a time, so there are no hash collisions.
    """
    text_ids = arrays.offsets_to_segment_ids(words.offsets)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    ngram_ids = text_ids[starts]
    for position in range(3):
        ngram_ids, _ = arrays.dictionary_encode(
            (ngram_ids.astype(np.int64) << 32) | words.codes[starts + position]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(text_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
