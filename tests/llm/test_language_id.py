"""Test Kneser-Ney models against the recursive definition, and language identification on held-out texts."""

import math
from collections import Counter

import numpy as np
import pytest

from crashmart.llm import queries
from crashmart.llm.kneser_ney import ORDER, SYMBOL_BITS, KneserNey, extract_ngrams
from crashmart.llm.language_id import train_language_identifier
from crashmart.session import SMALL_TABLE_BYTES, session_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def packed(symbols):
    return extract_ngrams(np.array(symbols, np.uint16), np.array([0, len(symbols)]), 0)


def reference_ngram_probability(counts, ngram):
    if not ngram:
        return 2.0**-SYMBOL_BITS
    lower_order_prob = reference_ngram_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def make_training_rows(rng):
    return [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 300 + ["bb", "cc"] * 100)
    ]


def identify_languages(spark, identifier, texts):
    predictions = collect_by_id(identifier.identify(documents(spark, enumerate(texts))))
    return [predictions[doc_id] for doc_id in range(len(texts))]


def test_probabilities_match_reference_and_sum_to_one(rng):
    symbols = rng.choices([1, 2, 3, 40_000], [9, 4, 2, 1], k=400)
    model = KneserNey.from_counts(*np.unique(packed(symbols), return_counts=True))
    padded = [0] * (ORDER - 1) + symbols
    counts = Counter(
        tuple(padded[start : start + ORDER]) for start in range(len(symbols))
    )
    for ngram in [tuple(rng.choices([1, 2, 3, 40_000, 9], k=ORDER)) for _ in range(60)]:
        assert model.surprise(packed(ngram))[-1] == pytest.approx(
            -math.log2(reference_ngram_probability(counts, ngram)), abs=1e-5
        )
        continuations = (packed(ngram)[-1] >> SYMBOL_BITS << SYMBOL_BITS) + np.arange(
            2**SYMBOL_BITS, dtype=np.uint64
        )
        assert np.exp2(-model.surprise(continuations)).sum() == pytest.approx(
            1, abs=1e-5
        )


@pytest.mark.parametrize("model_ngrams", [2_000_000, 1200])
def test_identifies_unseen_texts_and_rejects_unknown_languages(
    spark, rng, model_ngrams
):
    identifier = train_language_identifier(
        documents(spark, make_training_rows(rng)), model_ngrams=model_ngrams
    )
    assert (
        sum(len(model.discounted[-1].hashes) for model in identifier.models.values())
        <= model_ngrams
    )
    languages = ["aa", "bb", "cc"] * 30
    texts = [generate_text(rng, rng.choice([5, 50]), lang) for lang in languages] + [
        generate_text(rng, 200_000, "bb").upper()
    ]
    predictions = identify_languages(spark, identifier, texts)
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        (lang, False) for lang in [*languages, "bb"]
    ]
    assert all(0.5 < row["score"] <= 1 for row in predictions)
    for row in identify_languages(
        spark,
        identifier,
        [generate_text(rng, 40, "dd"), "the quick brown fox jumps over the lazy dog"],
    ):
        assert (
            row["rejected"]
            and row["lang_pred"] in languages
            and 0 <= row["score"] < 0.5
        )


def test_predictions_are_independent_of_executor_ngram_limit(spark, rng):
    rows = [*make_training_rows(rng), (900, "語彙の豊かな龍", "bb")]
    training_docs = documents(spark, rows)
    full_model = train_language_identifier(training_docs)
    capped_model = train_language_identifier(training_docs, model_ngrams=300)
    assert capped_model.limits == pytest.approx(full_model.limits)
    texts = [generate_text(rng, 30, lang) for lang in ("aa", "bb", "cc", "dd")] * 2 + [
        rows[-1][1],
        *EDGE_CASE_TEXTS,
    ]
    expected = identify_languages(spark, full_model, texts)
    with session_settings(spark, {SMALL_TABLE_BYTES: "100"}):
        actual = identify_languages(spark, capped_model, texts)
    float_columns = "score", "cross_entropy"
    assert actual == [
        row | {name: pytest.approx(row[name]) for name in float_columns}
        for row in expected
    ]
    test_docs = documents(spark, enumerate(texts))
    accepted = {
        doc_id: row
        for doc_id, row in collect_by_id(test_docs).items()
        if not expected[doc_id]["rejected"]
    }
    assert collect_by_id(capped_model.accepted(test_docs)) == accepted
    assert len(capped_model.tables.frequent.grams) * len(capped_model.languages) == 300


def test_texts_without_letters_are_undetermined(spark, rng):
    identifier = train_language_identifier(
        documents(spark, [*make_training_rows(rng), (1, None, "zz"), (2, "abc", None)])
    )
    assert sorted(identifier.models) == ["aa", "bb", "cc"]
    predictions = identify_languages(
        spark, identifier, [None, "", " \n", "12 ½ Ⅳ !? 😀", "語", "𝒜"]
    )
    assert [
        (row["lang_pred"], row["score"], row["rejected"]) for row in predictions[:4]
    ] == [("und", 0, True)] * 4
    assert all(row["lang_pred"] in identifier.models for row in predictions[4:])


def test_ties_break_alphabetically_and_empty_model_does_not_reject(spark):
    tied_model = train_language_identifier(
        documents(spark, [(1, "same text", "yy"), (2, "same text", "xx")])
    )
    assert [
        (row["lang_pred"], row["score"])
        for row in identify_languages(spark, tied_model, ["same"])
    ] == [("xx", 0.5)]
    empty_model = train_language_identifier(documents(spark, [(1, "unlabelled")]))
    assert [
        (row["lang_pred"], row["rejected"])
        for row in identify_languages(spark, empty_model, ["text"])
    ] == [("und", False)]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, sample_documents):
    predictions = collect_by_id(queries.document_languages(spark, sample_dir))
    held_out = [row for row in predictions.values() if row["held_out"]]
    assert sum(
        row["lang_pred"] == sample_documents[row["doc_id"]]["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row["rejected"] for row in held_out) <= 0.02 * len(held_out)
