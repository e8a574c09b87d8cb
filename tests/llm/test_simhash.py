"""Test SimHash fingerprints, bit-sliced search and near-duplicate groups against a brute-force reference."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from crashmart.llm import queries
from crashmart.llm.bit_slices import find_hamming_pairs
from crashmart.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_component_ids,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
            for shingle in shingles
        ),
        strict=True,
    )
    return int(
        "".join("01"[2 * column.count("1") > len(column)] for column in bit_columns)
        or "0",
        2,
    )


def reference_groups(fingerprints, radius):
    return get_component_ids(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints, a, b) <= radius
        ],
    )


def hamming_distance(fingerprints, a, b):
    return ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()


def make_clustered_fingerprints(rng, count, max_bit_flips):
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    noise_masks = (
        sum(2**bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(count)
    )
    return [rng.choice(centres) ^ mask for mask in noise_masks]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_search_matches_brute_force(rng, radius):
    fingerprints = make_clustered_fingerprints(rng, 400, radius + 2)
    bucket_ends = np.repeat([1, 64, 66, 200, 400], [1, 63, 2, 134, 200])
    batches = find_hamming_pairs(np.array(fingerprints, np.uint64), bucket_ends, radius)
    assert sorted(pair for batch in batches for pair in zip(*batch, strict=True)) == [
        (a, b)
        for a, b in combinations(range(400), 2)
        if b < bucket_ends[a] and hamming_distance(fingerprints, a, b) <= radius
    ]


@pytest.mark.parametrize(
    ("radius", "bucket_rows"), [(0, 2), (2, 2048), (1, 6), (2, 25), (3, 60)]
)
def test_splitting_skewed_buckets_preserves_connected_components(
    spark, rng, radius, bucket_rows
):
    signed_fingerprints = {
        value - 2**63 for value in make_clustered_fingerprints(rng, 900, radius + 3)
    }
    edges_df = find_hamming_edges(
        spark.createDataFrame(list(signed_fingerprints), "BIGINT").toDF("fingerprint"),
        radius,
        bucket_rows,
    )
    assert get_component_ids(
        signed_fingerprints, edges_df.collect()
    ) == reference_groups({value: value for value in signed_fingerprints}, radius)


@pytest.mark.usefixtures("either_route")
def test_groups_match_reference_for_duplicates_near_duplicates_and_edge_cases(
    spark, rng
):
    base_text = generate_text(rng, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base_text] * 30,
        base_text.upper(),
        generate_text(rng, 40_000),
    ]
    texts += [
        f"{base_text} {generate_text(rng, rng.randint(1, 12))}" for _ in range(40)
    ]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    actual = collect_by_id(near_duplicate_groups(documents(spark, enumerate(texts))))
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == reference_groups(fingerprints, 2)
    assert set(
        collect_by_id(drop_near_duplicates(documents(spark, enumerate(texts))))
    ) == set(reference_groups(fingerprints, 2).values())


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (4, "a b c"),
        (4, "a b c"),
        (None, "A b c"),
        (4, "d e f"),
        (None, "g h i"),
        (None, "g h i"),
    ]
    deduped_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((row.text, row.doc_id) for row in deduped_rows) == [
        ("a b c", 4),
        ("d e f", 4),
        ("g h i", None),
    ]
    groups = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(row.component_id or 0 for row in groups) == [0, 0, 4, 4, 4, 4]


def test_sample_corpus_groups_match_reference(spark, sample_dir, sample_documents):
    fingerprints = {
        doc_id: reference_fingerprint(row["text"])
        for doc_id, row in sample_documents.items()
    }
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_groups(fingerprints, 2).items()
    }
    assert set(queries.simhash_groups(spark, sample_dir).collect()) == expected
