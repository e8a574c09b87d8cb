"""Test bit-parallel edit distance and the edit-distance join against a brute-force all-pairs reference."""

from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col

from crashmart.llm import line_dedup, queries
from crashmart.llm.edit_distance import edit_distance
from crashmart.llm.line_dedup import remove_repeated_lines
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    levenshtein,
    generate_text,
)


def brute_force_line_dedup(texts, max_edits, full_length=20):
    def is_near_duplicate(a, b):
        allowed_edits = min(len(a), len(b), full_length) * max_edits // full_length
        return (
            abs(len(a) - len(b)) <= allowed_edits and levenshtein(a, b) <= allowed_edits
        )

    seen, expected = set(), {}
    for doc_id in sorted(texts):
        lines, exact_lines, near_lines = (texts[doc_id] or "").split("\n"), [], []
        for index, line in enumerate(lines):
            if line.encode().strip():
                if line in seen:
                    exact_lines.append(index)
                elif any(is_near_duplicate(line, seen_line) for seen_line in seen):
                    near_lines.append(index)
                seen.add(line)
        deduped_text = "\n".join(
            line
            for index, line in enumerate(lines)
            if index not in exact_lines + near_lines
        )
        expected[doc_id] = (
            None if texts[doc_id] is None else deduped_text,
            len(lines),
            exact_lines,
            near_lines,
        )
    return expected


def run_line_dedup(spark, texts, **options):
    rows = collect_by_id(
        remove_repeated_lines(documents(spark, texts.items()), **options)
    )
    return {
        key: (row["text"], row["n_lines"], row["exact_lines"], row["near_lines"])
        for key, row in rows.items()
    }


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_edit_distance_is_exact_up_to_the_limit(spark, rng, limit):
    texts = [
        "".join(rng.choices("aab😀", k=rng.choice([0, 1, 2, 5, 20, 90])))
        for _ in range(600)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 8))) for text in texts
    ] + [("", "a" * 70), ("a" * 70, "")]
    result_df = spark.createDataFrame(pairs, "a STRING, b STRING").select(
        "*", edit_distance(col("a"), col("b"), limit)
    )
    assert [
        (a, b, d)
        for a, b, d in result_df.collect()
        if d != min(levenshtein(a, b), limit + 1)
    ] == []


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_line_dedup_matches_brute_force(spark, rng, max_edits):
    base_lines = [
        generate_text(rng, 12, "cc")[:length]
        for length in (8, 10, 19, 20, 21, 22, 23, 30, 41)
    ] + ["ab" * 13]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
        for _ in range(400)
    ]
    texts = [
        "\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)
    ] + EDGE_CASE_TEXTS * 2
    texts = dict(enumerate(texts + [" " * 30 + "\n" + " " * 30], -5))
    assert run_line_dedup(spark, texts, max_edits=max_edits) == brute_force_line_dedup(
        texts, max_edits
    )


def test_short_lines_are_deduplicated_with_lower_edit_threshold(spark):
    base_text = "Les.\n語\n\nabcdefghij\nklmnopqrstuvwxyzABC"
    texts = {
        1: f"{base_text}\nLes.",
        2: "語\n\nLes.\nLes!",
        3: "abcdeXghij\nabYdefghYj\nklmnopqrs-tuvwxyzABC",
    }
    assert run_line_dedup(spark, texts) == {
        1: (base_text, 6, [5], []),
        2: ("\nLes!", 4, [0, 2], []),
        3: ("abYdefghYj", 3, [], [0, 2]),
    }


@pytest.mark.usefixtures("either_route")
def test_lines_that_share_a_segment_are_compared_in_tiles(spark, rng):
    texts = {
        doc_id: f"visitor count: {rng.randrange(10**6):06}\nthe same footer everywhere"
        for doc_id in range(300)
    }
    expected = brute_force_line_dedup(texts, 2)
    assert run_line_dedup(spark, texts) == expected
    assert 20 < sum(len(near_lines) for *_, near_lines in expected.values()) < 280


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_splitting_skewed_segments_preserves_all_matches(
    spark, rng, monkeypatch, max_edits
):
    monkeypatch.setattr(line_dedup, "_MANY_LINES", 8)
    alphabet = "abcdeжз語😀😁𝒜\x00"
    base_lines = [
        "the same opening: " + "".join(rng.choices(alphabet, k=12)) for _ in range(40)
    ]
    texts = {
        doc_id: apply_random_edits(
            rng, rng.choice(base_lines), rng.randint(0, 3), alphabet
        )
        for doc_id in range(200)
    }
    expected = brute_force_line_dedup(texts, max_edits)
    assert run_line_dedup(spark, texts, max_edits=max_edits) == expected
    assert 20 < sum(len(near_lines) for *_, near_lines in expected.values()) < 160


def test_common_prefix_does_not_cause_all_pairs_comparison(spark, rng, monkeypatch):
    max_bucket_sizes = []
    original_fn = line_dedup._crowds

    def record_max_bucket_size(members):
        skewed_buckets = original_fn(members)
        max_bucket_sizes.append(skewed_buckets.metrics["largest"])
        return skewed_buckets

    monkeypatch.setattr(line_dedup, "_crowds", record_max_bucket_size)
    lines = [
        "posted in the general forum by " + "".join(rng.choices(ascii_lowercase, k=50))
        for _ in range(3000)
    ]
    actual = run_line_dedup(
        spark,
        dict(enumerate(lines + [f"{line[:40]}#{line[41:-1]}#" for line in lines[:30]])),
    )
    assert {doc_id for doc_id, (*_, near_lines) in actual.items() if near_lines} == set(
        range(3000, 3030)
    )
    assert max_bucket_sizes[0] == 3030 and max_bucket_sizes[-1] < 30


def test_handles_long_lines_and_large_line_counts(spark, rng):
    long_line = generate_text(rng, 30_000)
    short_lines = [generate_text(rng, 8) for _ in range(5000)]
    actual = run_line_dedup(
        spark,
        {
            1: long_line,
            2: "X" + long_line[:-1],
            3: "YY" + long_line + "Y",
            4: "\n".join(short_lines * 2),
        },
    )
    assert [actual[doc_id][3] for doc_id in (1, 2, 3)] == [[], [0], []]
    assert actual[4] == ("\n".join(short_lines), 10_000, list(range(5000, 10_000)), [])


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    line = "a line that is long enough to count"
    actual = remove_repeated_lines(
        documents(spark, [(None, line + "!"), (9, line), (9, line), (10, line)])
    ).collect()
    assert sorted((row.doc_id or 99, row.text) for row in actual) == [
        (9, line),
        (9, line),
        (10, ""),
        (99, ""),
    ]


def test_deduplicates_sample_corpus_without_python_udfs(
    spark, sample_dir, sample_documents
):
    def get_non_blank_lines(rows):
        return [
            line
            for row in rows
            for line in (row["text"] or "").split("\n")
            if line.strip()
        ]

    result_df = queries.deduplicated_lines(spark, sample_dir)
    rows = collect_by_id(result_df).values()
    before = get_non_blank_lines(sample_documents.values())
    after = get_non_blank_lines(rows)
    assert (
        len(after)
        == len(set(after))
        == len(set(before)) - sum(row["n_near"] for row in rows)
    )
    assert sum(row["n_exact"] for row in rows) == len(before) - len(set(before))
    assert [
        node
        for node in ("Python", "Arrow", "Pandas")
        if node in get_physical_plan(result_df)
    ] == []
