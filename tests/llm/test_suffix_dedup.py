"""Test depth-limited suffix sorting and substring deduplication against a brute-force reference."""

import hashlib
import re

import numpy as np
import pytest

from crashmart.llm import queries
from crashmart.llm.suffix_dedup import remove_repeated_windows
from crashmart.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force_suffix_dedup(texts, window):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        expected[doc_id] = spans, bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
    return expected


def assert_matches_brute_force(spark, texts, window, **options):
    actual = collect_by_id(
        remove_repeated_windows(
            documents(spark, texts.items()), window=window, **options
        )
    )
    assert {
        doc_id: (row["spans"], row["kept"]) for doc_id, row in actual.items()
    } == brute_force_suffix_dedup(texts, window)


@pytest.mark.parametrize("depth", [1, 3, 4, 10, 37])
def test_suffixes_are_stably_sorted_up_to_depth(rng, depth):
    data = bytes(rng.choices(b"\x00a\xff", [1, 12, 1], k=3000))
    starts = np.arange(len(data) - depth + 1)
    order, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts // 1000, depth
    )
    keys = [(start // 1000, data[start : start + depth]) for start in starts]
    assert order.tolist() == sorted(starts, key=keys.__getitem__)
    assert is_group_start.tolist() == [
        rank == 0 or keys[order[rank - 1]] != keys[start]
        for rank, start in enumerate(order)
    ]


@pytest.mark.parametrize("window", [1, 7, 100])
def test_handles_duplicates_shared_passages_overlaps_and_edge_cases(spark, rng, window):
    base_text = generate_text(rng, 300, "cc")
    passage = generate_text(rng, 40)
    texts = [
        base_text,
        base_text,
        *(apply_random_edits(rng, base_text, n_edits) for n_edits in (1, 5, 30)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        generate_text(rng, 30) + passage[:length] + generate_text(rng, 30, "dd")
        for length in (98, 99, 100, 101, 200, 200)
    ]
    texts += ["xy" * 51, "z" * 100, "q" * 101, passage * 3, "0123456789" * 11]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, {3 * index - 20: text for index, text in enumerate(texts)}, window
    )


def test_windows_do_not_cross_document_boundaries(spark, rng):
    text = generate_text(rng, 60)[:150]
    assert_matches_brute_force(spark, {1: text[:75], 2: text[75:], 3: text}, 100)


def test_removes_distant_duplicates_within_long_document(spark, rng):
    passage = generate_text(rng, 50)
    assert_matches_brute_force(
        spark,
        {1: passage.join(generate_text(rng, 30_000) for _ in range(4)) + "-" * 50_000},
        100,
    )


@pytest.mark.usefixtures("either_route")
def test_skewed_anchors_are_partitioned_by_window(spark, rng):
    line = generate_text(rng, 30)[:92]
    texts = {
        doc_id: generate_text(rng, 5) + line + generate_text(rng, 5)
        for doc_id in range(120)
    }
    assert_matches_brute_force(spark, texts, 100, bucket_stretches=3)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark, rng):
    text = generate_text(rng, 60)
    other_text = generate_text(rng, 60)
    rows = [(None, text), (5, text), (5, text), (5, other_text), (6, other_text)]
    actual = remove_repeated_windows(documents(spark, rows)).collect()
    assert sorted((row.doc_id or 99, bytes(row.kept)) for row in actual) == sorted(
        [
            (5, text.encode()),
            (5, text.encode()),
            (5, other_text.encode()),
            (6, b""),
            (99, b""),
        ]
    )


def test_sample_corpus_dedup_matches_brute_force(spark, sample_dir, sample_documents):
    texts = {doc_id: row["text"] or "" for doc_id, row in sample_documents.items()}
    actual = collect_by_id(queries.repeated_passages(spark, sample_dir))
    for doc_id, (spans, deduped_bytes) in brute_force_suffix_dedup(texts, 100).items():
        n_bytes = len(texts[doc_id].encode())
        expected = (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        assert tuple(actual[doc_id].values()) == expected
