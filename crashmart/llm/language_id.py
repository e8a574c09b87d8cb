"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy in bits per character. It is rejected if that value
exceeds the language's calibrated threshold, which suggests an unseen language or non-linguistic content.
"""

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    left,
    lit,
    pmod,
    posexplode,
    reverse,
    sha2,
    unhex,
    xxhash64,
)

from crashmart.functions.names import as_column
from crashmart.llm import arrays
from crashmart.llm.documents import (
    map_texts,
    map_values,
    normalize_utf8,
    with_struct_fields,
)
from crashmart.llm.kneser_ney import KneserNey, extract_ngrams
from crashmart.llm.kneser_ney_tables import FrequentNgrams, KneserNeyTables
from crashmart.llm.quantile_sketch import estimate_quantiles, sketch
from crashmart.llm.runtime import prepare_workers
from crashmart.operators.joins import lookup
from crashmart.operators.sizing import SizedTable, materialize
from crashmart.sources.workspace import checkpoint

UNDETERMINED = "und"

_SPACE = ord(" ")
# One in this many labelled texts is held out to calibrate models trained on the rest.
_CALIBRATION_SHARE = 10
# Around the threshold, the odds that a text fits its language halve each time cross-entropy rises by this much.
_BITS_PER_HALVING = 0.25
_BLOCK_BYTES = 2**21
_PREDICTION_SCHEMA = (
    "STRUCT<lang_pred: STRING, score: DOUBLE, cross_entropy: DOUBLE, rejected: BOOLEAN>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with per-language ``models`` and rejection thresholds (``limits``) in bits per character.

    Models too large for executor memory are stored in ``tables`` instead, which gives the same predictions.
    """

    models: dict[str, KneserNey]
    limits: dict[str, float]
    tables: KneserNeyTables | None = None

    @property
    def languages(self) -> list[str]:
        """The languages seen in training, sorted."""
        return self.tables.languages if self.tables else sorted(self.models)

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``cross_entropy`` in bits per character, ``score`` and ``rejected``.

        ``score`` is the predicted language's probability among the trained languages, times a sigmoid that drops
        to 0.5 at its threshold. Predictions depend only on the text, and ties go to the language that sorts first.
        A text that is null or has no letters is labelled ``und``, scored 0 and rejected. If there are no trained
        languages, all other texts are also ``und`` but are accepted, as there is no evidence for rejecting them.
        """
        df, prediction, temp_columns = self._verdicts(docs, text_column)
        return with_struct_fields(df, prediction).drop(*temp_columns)

    def accepted(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, returning the rest unchanged."""
        df, prediction, temp_columns = self._verdicts(docs, text_column)
        return df.filter(~prediction["rejected"]).drop(*temp_columns)

    def _verdicts(
        self, docs: DataFrame, text_column: str
    ) -> tuple[DataFrame, Column, list[str]]:
        """Return ``docs`` with any temporary columns added, the prediction struct, and the temporary column names."""
        sc = docs.sparkSession.sparkContext
        languages = self.languages
        thresholds = self.limits
        if not self.tables:
            models_bc = sc.broadcast(self.models)

            def predict_in_memory(texts: pa.Array) -> pa.Array:
                return _predict_languages(
                    *_score_with_models(models_bc.value, texts), languages, thresholds
                )

            return (
                docs,
                map_texts(
                    text_column, predict_in_memory, _PREDICTION_SCHEMA, _BLOCK_BYTES
                ),
                [],
            )

        frequent_bc = sc.broadcast(self.tables.frequent)

        def predict_with_rare_bits(texts: pa.Array, rare_bits: pa.Array) -> pa.Array:
            block_scores = [
                _score_frequent_ngrams(frequent_bc.value, block)
                for block in arrays.iter_blocks(texts, _BLOCK_BYTES)
            ]
            bits, lengths, has_letter = (
                np.concatenate(parts, axis=-1)
                for parts in zip(*block_scores, strict=True)
            )
            bits += rare_bits.flatten().to_numpy().reshape(-1, len(languages)).T
            return _predict_languages(bits, lengths, has_letter, languages, thresholds)

        join_key, bits_column = (
            f"{name}_{uuid.uuid4().hex}" for name in ("digest", "bits")
        )
        text = normalize_utf8(text_column)
        digest = unhex(left(sha2(text, 256), lit(32)))
        rare_ngrams = map_texts(
            text_column,
            lambda texts: _extract_rare_ngrams(frequent_bc.value, texts),
            "ARRAY<BIGINT>",
            _BLOCK_BYTES,
        )
        rare_scores = _score_rare_ngrams(
            self.tables, docs.select(digest.alias("digest"), rare_ngrams.alias("grams"))
        )
        df = lookup(
            docs.withColumn(join_key, digest),
            rare_scores.reduced_to(rare_scores.df.toDF(join_key, bits_column)),
            [join_key],
            "left",
        )
        return (
            df,
            map_values(
                predict_with_rare_bits,
                _PREDICTION_SCHEMA,
                text,
                coalesce(bits_column, lit([0.0] * len(languages))),
            ),
            [join_key, bits_column],
        )


def train_language_identifier(
    docs: DataFrame,
    *,
    false_rejection_rate: float = 0.001,
    model_ngrams: int = 2_000_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdentifier:
    """Train on all rows with a language label and non-empty text, without deduplicating them.

    The models use every n-gram in the training data. ``model_ngrams`` only limits how many each executor keeps in
    memory: beyond that, less frequent n-grams are scored with joins, which is slower but gives the same result.

    A tenth of the texts are held out to calibrate the rejection thresholds. Each language's threshold is the
    midpoint between the median cross-entropy of its texts and that of the same texts reversed (a proxy for an
    unseen language). It is raised if needed to keep the rejected fraction of the language's own texts within
    ``false_rejection_rate``. A language without calibration texts has no threshold.
    """
    prepare_workers(docs.sparkSession)
    labelled = (
        docs.select(
            as_column(language_column).cast("string").alias("lang"),
            normalize_utf8(text_column).alias("text"),
        )
        .filter("lang IS NOT NULL")
        .withColumn("calibrates", pmod(xxhash64("text"), lit(_CALIBRATION_SHARE)) == 0)
    )
    counts = _aggregate_ngram_counts(labelled)
    calibration_identifier = _build_identifier(
        counts, "without_calibration", model_ngrams
    )
    thresholds = _calibrate_thresholds(
        calibration_identifier, labelled.filter("calibrates"), false_rejection_rate
    )
    return replace(
        _build_identifier(counts, "everywhere", model_ngrams), limits=thresholds
    )


def _aggregate_ngram_counts(labelled: DataFrame) -> SizedTable:
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang STRING, calibrates BOOLEAN, gram BIGINT, n BIGINT"
    )
    return materialize(
        partial_counts.groupBy("lang", "gram").agg(
            F.sum("n").alias("everywhere"),
            expr("sum(if(calibrates, 0, n))").alias("without_calibration"),
        )
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "calibrates"], use_threads=False)
            .aggregate([("text", "list")])
        )
        for language, is_holdout, texts in zip(
            groups["lang"], groups["calibrates"], groups["text_list"], strict=True
        ):
            ngrams, counts = pc.value_counts(
                _extract_text_ngrams(texts.values)[0].view(np.int64)
            ).flatten()
            labels = {
                "lang": pa.repeat(language, len(ngrams)),
                "calibrates": pa.repeat(is_holdout, len(ngrams)),
            }
            yield pa.record_batch({**labels, "gram": ngrams, "n": counts})


def _build_identifier(
    counts: SizedTable, count_column: str, model_ngrams: int
) -> LanguageIdentifier:
    """Build an identifier from the counts in ``count_column``, without rejection thresholds."""
    nonzero_counts = counts.df.select(
        "lang", "gram", col(count_column).alias("n")
    ).filter("n > 0")
    if counts.rows <= model_ngrams or nonzero_counts.isEmpty():
        return LanguageIdentifier(_fit_models(nonzero_counts.toArrow()), {})
    return LanguageIdentifier(
        {}, {}, KneserNeyTables.from_counts(nonzero_counts, model_ngrams)
    )


def _fit_models(counts: pa.Table) -> dict[str, KneserNey]:
    groups = counts.group_by("lang", use_threads=False).aggregate(
        [("gram", "list"), ("n", "list")]
    )
    return {
        language.as_py(): KneserNey.from_counts(
            ngrams.values.to_numpy().view(np.uint64), n.values.to_numpy()
        )
        for language, ngrams, n in zip(
            groups["lang"], groups["gram_list"], groups["n_list"], strict=True
        )
    }


def _calibrate_thresholds(
    identifier: LanguageIdentifier, holdout: DataFrame, false_rejection_rate: float
) -> dict[str, float]:
    with_reversed = holdout.select(
        "lang", posexplode(array("text", reverse("text"))).alias("reversed", "text")
    )
    predictions = identifier.identify(with_reversed).filter(
        "reversed = 1 OR lang_pred = lang"
    )
    group_keys = ["lang", "reversed"]
    quantile_levels = {"typical": 0.5, "extreme": 1 - false_rejection_rate}
    quantiles = estimate_quantiles(
        sketch(predictions, group_keys, col("cross_entropy")),
        group_keys,
        quantile_levels,
    )
    rows = quantiles.filter(col("lang").isin(*identifier.languages)).collect()
    reversed_medians = {row.lang: row.typical for row in rows if row.reversed}
    return {
        row.lang: max(row.extreme, (row.typical + reversed_medians[row.lang]) / 2)
        for row in rows
        if not row.reversed
    }


def _predict_languages(
    bits: np.ndarray,
    lengths: np.ndarray,
    has_letter: np.ndarray,
    languages: list[str],
    thresholds: dict[str, float],
) -> pa.Array:
    """Build the predictions for a block of texts from their total surprisal in each language."""
    is_scorable = has_letter & bool(languages)
    best_index = np.where(is_scorable, bits.argmin(axis=0), len(languages))
    entropy = bits.min(axis=0) / np.maximum(lengths, 1)
    excess_entropy = (
        entropy
        - np.array(
            [*(thresholds.get(language, np.inf) for language in languages), np.inf]
        )[best_index]
    )
    posterior = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
    fit_weight = np.exp2(-np.logaddexp2(0, excess_entropy / _BITS_PER_HALVING))
    return arrays.build_struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(best_index),
        score=posterior * fit_weight * is_scorable,
        cross_entropy=pa.array(entropy, mask=~is_scorable),
        rejected=~has_letter | (excess_entropy > 0),
    )


def _score_with_models(
    models: dict[str, KneserNey], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's total surprisal per language, its length, and whether it contains a letter."""
    ngrams, offsets, has_letter = _extract_text_ngrams(texts)
    codes, unique_ngrams = arrays.dictionary_encode(ngrams)
    bits = np.zeros((max(1, len(models)), len(texts)))
    for lang_index, language in enumerate(sorted(models)):
        surprisal = models[language].surprise(unique_ngrams.to_numpy())
        bits[lang_index] = arrays.sum_segments(
            surprisal.take(codes), offsets, np.float64
        )
    return bits, np.diff(offsets), has_letter


def _score_frequent_ngrams(
    frequent: FrequentNgrams, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score texts like :func:`_score_with_models`, excluding the n-grams from :func:`_extract_rare_ngrams`."""
    ngrams, offsets, has_letter = _extract_text_ngrams(texts)
    codes, unique_ngrams = arrays.dictionary_encode(ngrams)
    indices = frequent.places(unique_ngrams.to_numpy()).take(codes)
    bits = np.array(
        [
            arrays.sum_segments(surprisal.take(indices), offsets, np.float64)
            for surprisal in frequent.bits
        ]
    )
    return bits, np.diff(offsets), has_letter


def _extract_rare_ngrams(frequent: FrequentNgrams, texts: pa.Array) -> pa.Array:
    """Return each text's n-grams that are not cached in ``frequent``, including duplicates."""
    ngrams, offsets, _ = _extract_text_ngrams(texts)
    codes, unique_ngrams = arrays.dictionary_encode(ngrams)
    is_rare = (frequent.places(unique_ngrams.to_numpy()) < 0).take(codes)
    return arrays.build_list_array(
        ngrams[is_rare].view(np.int64),
        arrays.lengths_to_offsets(arrays.sum_segments(is_rare, offsets)),
    )


def _score_rare_ngrams(tables: KneserNeyTables, texts: DataFrame) -> SizedTable:
    """Sum the per-language surprisal (``bits``) of the rare ``grams`` for each text ``digest`` that has any."""

    def materialize_with_array_size(df: DataFrame) -> SizedTable:
        table = materialize(df)
        return replace(
            table, bytes=table.bytes + 8 * len(tables.languages) * table.rows
        )

    ngrams = checkpoint(texts.dropDuplicates(["digest"])).select(
        "digest", explode("grams").alias("gram")
    )
    total_bits = array(
        *(F.sum(col("bits")[lang_index]) for lang_index in range(len(tables.languages)))
    )
    return materialize_with_array_size(
        lookup(ngrams, materialize_with_array_size(tables.surprise(ngrams)), ["gram"])
        .groupBy("digest")
        .agg(total_bits.alias("bits"))
    )


def _extract_text_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened n-grams, the per-text offsets, and whether each text contains a letter."""
    code_points, offsets = arrays.decode_code_points(texts)
    symbols, is_letter = _build_symbol_table()
    has_letter = arrays.sum_segments(is_letter.take(code_points), offsets, np.bool_)
    return (
        extract_ngrams(symbols.take(code_points), offsets, _SPACE),
        offsets,
        has_letter,
    )


@cache
def _build_symbol_table() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup arrays for each code point's normalized symbol and whether it is a letter.

    Letters are lowercased, whitespace maps to a space and digits map to ``0``. Code points beyond 16 bits wrap around.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.view("<U1")
    symbols = code_points.astype(np.uint16)
    uppercase = np.flatnonzero(np.strings.isupper(characters))
    symbols[uppercase] = np.array(
        [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    ).astype(np.uint16)
    symbols[np.strings.isspace(characters)] = _SPACE
    symbols[np.strings.isdigit(characters)] = ord("0")
    return symbols, np.strings.isalpha(characters)
