"""Test the subword classifier's accuracy on held-out texts."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crashmart.llm import queries
from crashmart.llm.quality_classifier import train_classifier
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def make_training_examples(rng, count):
    """Generate labeled examples of clean and low-quality text (all caps, repeated words or repeated lines)."""
    transforms = {
        "good": lambda text: text,
        "loud": lambda text: text.upper().replace(" ", "!! "),
        "stutter": lambda text: " ".join(
            f"{word} {word} {word}" for word in text.split()
        ),
        "echo": lambda text: "\n".join([text] * 4),
    }
    return [
        (doc_id, transforms[label](generate_text(rng, 40)), label)
        for doc_id, label in enumerate([*transforms] * count)
    ]


def train_test_classifier(spark, rows, partitions=3, **options):
    docs = documents(spark, rows, partitions)
    return train_classifier(docs, docs, label_column="lang", updates=3000, **options)


def test_classifies_unseen_texts_and_weight_folding_preserves_probabilities(spark, rng):
    classifier = train_test_classifier(spark, make_training_examples(rng, 60))
    _, texts, labels = zip(*make_training_examples(rng, 40), strict=True)
    probabilities = classifier.chances(pa.array(texts))
    assert (
        tuple(classifier.labels[index] for index in probabilities.argmax(axis=1))
        == labels
    )
    assert classifier.folded().chances(pa.array(texts)) == pytest.approx(
        probabilities, abs=1e-5
    )


def test_probabilities_are_independent_of_batching(spark, rng):
    classifier = train_test_classifier(
        spark,
        [
            *make_training_examples(rng, 20),
            (-1, None, "loud"),
            (-2, "unlabelled", None),
        ],
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 100_000)]
    actual = collect_by_id(
        documents(spark, enumerate(texts)).select(
            "doc_id", classifier.chance("text", "good").alias("p")
        )
    )
    expected = [
        classifier.chances(pa.array([text or ""]))[0, classifier.labels.index("good")]
        for text in texts
    ]
    assert [actual[doc_id]["p"] for doc_id in range(len(texts))] == pytest.approx(
        expected, abs=1e-5
    )


def test_sampling_is_independent_of_partitioning_and_duplicates(spark, rng):
    rows = make_training_examples(rng, 40)
    first_model = train_test_classifier(spark, rows, partitions=1, sample_rows=30)
    second_model = train_test_classifier(
        spark, rows[::-1] + rows[:1] * 99, partitions=5, sample_rows=30
    )
    assert np.array_equal(first_model.embeddings, second_model.embeddings)


def test_sampling_respects_byte_limit(spark):
    assert train_test_classifier(
        spark, [(1, "short", "small"), (2, "long " * 100, "large")], sample_bytes=100
    ).labels == ("small",)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0), ([(1, "a", "loud")], 0), ([(1, "a", "good")], 1)]
)
def test_handles_fewer_than_two_labels(spark, rows, expected):
    assert documents(spark, [(1, "b")]).select(
        train_test_classifier(spark, rows).chance("text", "good")
    ).first() == (expected,)


def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, sample_documents, tmp_path
):
    predictions = collect_by_id(queries.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    labels = {
        doc_id: row["quality"]
        for doc_id, row in sample_documents.items()
        if row["quality"] is not None
    }
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for doc_id, row in predictions.items()
            if row["held_out"] and labels.get(doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct)

    flipped_labels = [
        label ^ predictions[doc_id]["held_out"] for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == predictions
