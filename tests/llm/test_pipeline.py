"""Test the corpus pipeline end to end, and each stage and operator on edge-case inputs."""

from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from crashmart.llm import quality_rules, queries, sentencepiece_codec
from crashmart.llm.documents import with_struct_fields
from crashmart.llm.language_id import train_language_identifier
from crashmart.llm.line_dedup import remove_repeated_lines
from crashmart.llm.quality_classifier import train_classifier
from crashmart.llm.runtime import resolve_tokenizer_path
from crashmart.llm.secret_scan import SecretScanner
from crashmart.llm.simhash import near_duplicate_groups
from crashmart.llm.suffix_dedup import remove_repeated_windows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "id doc variant row note line number key start ids spans kept score fingerprint n_words scope a.b".split()


def rules(docs):
    counts_df = quality_rules.with_text_counts(docs)
    thresholds = quality_rules.compute_adaptive_thresholds(
        quality_rules.sketch_signals(counts_df)
    )
    return quality_rules.apply_quality_rules(counts_df, thresholds)


def secrets(docs):
    return docs.withColumn(
        "spans", SecretScanner(resolve_tokenizer_path(queries.RANK_FILE)).spans("text")
    )


def pieces(docs):
    return with_struct_fields(
        docs,
        sentencepiece_codec.encode(
            "text", resolve_tokenizer_path(queries.SENTENCEPIECE_FILE)
        ),
    )


def languages(docs):
    return train_language_identifier(docs).identify(docs)


def scores(docs):
    return docs.withColumn(
        "score",
        train_classifier(docs, docs, label_column="lang", updates=50).chance(
            "text", "aa"
        ),
    )


def run_stage(apply, docs):
    return apply(docs.sparkSession, docs, "")


OPERATORS = (
    remove_repeated_windows,
    remove_repeated_lines,
    near_duplicate_groups,
    rules,
    secrets,
    pieces,
    languages,
)
STAGES = {
    f"stage_{name}": partial(run_stage, apply) for name, apply in corpus_pipeline.STAGES
}
STEPS = {operator.__name__: operator for operator in (*OPERATORS, scores)} | STAGES


@pytest.mark.parametrize("name", STEPS)
def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark, rng, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (19, generate_text(rng, 50_000), "aa"),
    ]
    rows += [
        (None, generate_text(rng, 60), "aa"),
        (20, generate_text(rng, 60, "bb"), "bb", "web"),
    ]
    docs = documents(spark, rows + rows[-2:])
    baseline = STEPS[name](docs).toArrow()
    assert baseline.num_rows == len(rows) + 2 or name.startswith("stage_")

    wide_result = STEPS[name](
        docs.select(
            "*",
            *(
                lit("extra").alias(column_name)
                for column_name in CONFLICTING_COLUMN_NAMES
            ),
        )
    ).toArrow()
    assert sorted(
        map(str, wide_result.select(baseline.column_names).to_pylist())
    ) == sorted(map(str, baseline.to_pylist()))
    assert {
        value
        for column in wide_result.drop_columns(baseline.column_names)
        for value in column.to_pylist()
    } <= {"extra"}

    empty_result = STEPS[name](documents(spark, [])).toArrow()
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        baseline.column_names,
    )


def test_exact_duplicate_with_short_line_is_dropped_entirely(spark, rng):
    text = f"{generate_text(rng, 30)}\nKa mi.\n\n{generate_text(rng, 30)}"
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, [(1, text), (2, text)]), ""
    )
    assert [(row.doc_id, row.text) for row in deduped_df.collect()] == [(1, text)]


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, rng, tmp_path
):
    clean_texts = {
        doc_id: "\n".join(generate_text(rng, 30) for _ in range(3))
        for doc_id in range(150)
    }
    unique_line = generate_text(rng, 50)
    first_line = clean_texts[0].split("\n")[0]
    dirty_texts = {
        200: generate_text(rng, 50, "dd"),
        201: "1234 5678",
        202: clean_texts[1],
        203: f"{unique_line}\n{first_line}!",
        204: clean_texts[2].replace("\n", " ").upper(),
        # Fake credential for testing.
        205: f"{unique_line[::-1]} {generate_text(rng, 400)} password=not.a.real.password",
    }
    rows = [
        *((doc_id, text, "aa") for doc_id, text in clean_texts.items()),
        *dirty_texts.items(),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    chunks = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .orderBy("doc_id", "start")
        .collect()
    )
    stage_outputs = [
        spark.read.parquet(str(Path(tmp_path, "out", name)))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    assert [
        sorted(set(collect_by_id(df)) - set(clean_texts)) for df in stage_outputs
    ] == [
        [202, 203, 204, 205],
        [203, 204, 205],
        [203, 205],
        [203, 205],
    ]
    expected = clean_texts | {
        203: unique_line,
        205: dirty_texts[205].replace("not.a.real.password", "[SECRET]"),
    }
    assert {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in collect_by_id(stage_outputs[-1]).items()
    } == {doc_id: (text, len(text)) for doc_id, text in expected.items()}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_LEVEL_FILE))
    assert np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist() == [
        token
        for text in expected.values()
        for token in [*tokenizer.encode(text).ids, 0]
    ]
