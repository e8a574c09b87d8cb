"""Test text counts and quantile sketches against exact references, and check per-group adaptive thresholds."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from crashmart.llm import queries
from crashmart.llm.quality_rules import (
    COUNT_COLUMNS,
    compute_adaptive_thresholds,
    apply_quality_rules,
    with_text_counts,
    sketch_signals,
)
from crashmart.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    sketch,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_capitals": len(re.findall("[A-Z]", text)),
    }


def judged(spark, rows):
    counts_df = with_text_counts(
        documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    results = collect_by_id(
        apply_quality_rules(
            counts_df,
            compute_adaptive_thresholds(sketch_signals(counts_df), min_documents=20),
        )
    )
    return [results[doc_id] for doc_id in range(len(rows))]


def test_text_counts_match_reference(spark, rng):
    texts = [
        "".join(rng.choices("aB#é \n\r", k=rng.randint(0, 80))) for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        generate_text(rng, 100_000),
    ]
    actual = collect_by_id(with_text_counts(documents(spark, enumerate(texts))))
    assert [
        {name: actual[doc_id][name] for name in COUNT_COLUMNS}
        for doc_id in range(len(texts))
    ] == [reference_counts(text or "") for text in texts]


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark, rng):
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 4) for _ in range(1700)])
    df = spark.createDataFrame(
        [(index % 7, x) for index, x in enumerate([*values, None])],
        "part INT, x DOUBLE",
    )
    merged_df = merge(sketch(df, ["part"], col("x")), [])
    assert sorted(merged_df.collect()) == sorted(sketch(df, [], col("x")).collect())
    quantiles = {"a": 0.1, "b": 0.25, "c": 0.5, "d": 0.999, "e": 1.0}
    estimates = estimate_quantiles(merged_df, [], quantiles).first()
    assert estimates.n == len(values)
    for name, quantile in quantiles.items():
        assert estimates[name] == pytest.approx(
            values[math.ceil(quantile * len(values)) - 1], rel=RELATIVE_ERROR
        )


@pytest.mark.usefixtures("either_route")
def test_thresholds_adapt_to_each_group(spark, rng):
    def make_symbol_heavy_text():
        return generate_text(rng, 80).replace(" ", "* ")

    rows = [
        (make_symbol_heavy_text(), *group)
        for group in [
            ("aa", "code"),
            ("aa", "news"),
            ("aa", "tiny"),
            ("bb", "tiny"),
            (None,),
        ]
    ]
    rows += [(make_symbol_heavy_text(), "aa", "code") for _ in range(30)] + [
        (make_symbol_heavy_text(), "bb", f"site{n}") for n in range(30)
    ]
    rows += [(generate_text(rng, 80), "aa", "news") for _ in range(300)]
    actual = judged(spark, rows)
    assert [row["failed_signals"] for row in actual[:5]] == [
        [],
        ["symbols"],
        ["symbols"],
        [],
        ["symbols"],
    ]
    assert [row["kept"] for row in actual] == [
        not row["failed_signals"] for row in actual[:5]
    ] + [True] * 360


def test_base_rules_at_boundary_values(spark):
    def make_text(n_repeated, n_unique):
        return " ".join(
            ["same"] * n_repeated + [f"w{index:03}" for index in range(n_unique)]
        )

    actual = judged(
        spark,
        [
            (make_text(0, 49),),
            (make_text(0, 50),),
            (make_text(30, 30),),
            (make_text(31, 30),),
            (None,),
        ],
    )
    assert [row["base_failed"] for row in actual] == [True, False, False, True, True]
    assert not any(row["kept"] for row in actual if row["base_failed"])


def test_keeps_good_and_drops_low_quality_sample_documents(
    spark, sample_dir, sample_documents
):
    actual = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    kept_by_label = {0: [], 1: [], None: []}
    for doc_id, row in actual.items():
        if not row["base_failed"]:
            kept_by_label[sample_documents[doc_id]["quality"]].append(row["kept"])
    assert sum(kept_by_label[1]) >= 0.95 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) <= 0.1 * len(kept_by_label[0])
