"""Test sorted-projection embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from crashmart.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    estimate_num_passes,
)
from tests.llm.corpus import get_component_ids

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def collect_near_duplicates(spark, rows, **options):
    table = pa.Table.from_pylist(
        [dict(zip(VECTOR_SCHEMA.names, row, strict=True)) for row in rows],
        VECTOR_SCHEMA,
    )
    return Counter(
        map(
            tuple,
            find_near_duplicate_vectors(
                spark.createDataFrame(table).repartition(3), **options
            ).collect(),
        )
    )


def brute_force_near_duplicates(rows):
    by_label, edges = defaultdict(list), []
    for vec_id, vector, label in rows:
        by_label[label].append((vec_id, np.divide(vector, np.linalg.norm(vector))))
    for members in by_label.values():
        ids, unit_vectors = zip(*members, strict=True)
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(np.inner(unit_vectors, unit_vectors) >= 0.98)
            if a != b
        ]
    degrees = Counter(a for a, _ in edges)
    component_ids = get_component_ids([row[0] for row in rows], edges)
    return Counter(
        (vec_id, degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in component_ids.items()
    )


def make_vector_with_similarity(rng, vector, cosine):
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit_vector * (unit_vector @ orthogonal)
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


@pytest.mark.usefixtures("either_route")
def test_matches_brute_force_on_threshold_pairs_chains_dense_clusters_and_duplicates(
    spark,
):
    rng = np.random.default_rng(3)
    vectors = list(rng.standard_normal((900, 32)))
    vectors += [
        make_vector_with_similarity(rng, vectors[i], (0.9801, 0.9799)[i % 3 == 0])
        for i in range(200)
    ]
    vectors += [
        make_vector_with_similarity(rng, vectors[300], rng.uniform(0.985, 1))
        for _ in range(900)
    ]
    vectors += [
        make_vector_with_similarity(rng, vectors[302], 0.999) for _ in range(300)
    ] + [vectors[301]] * 300
    for _ in range(60):
        vectors.append(make_vector_with_similarity(rng, vectors[-2], 0.985))
    rows = [(5000 - i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)]
    assert collect_near_duplicates(
        spark, rows, window=16
    ) == brute_force_near_duplicates(rows)


@pytest.mark.parametrize("near_copies", [0, 15_000])
def test_finds_isolated_pairs_in_anisotropic_embeddings(spark, near_copies):
    rng = np.random.default_rng(4)
    base_vector = rng.standard_normal(64)
    vectors = [make_vector_with_similarity(rng, base_vector, 0.95) for _ in range(1500)]
    vectors += [
        make_vector_with_similarity(rng, vector, 0.981) for vector in vectors[:200]
    ]
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    cluster_rows = [
        (10_000 + n, [1.0, n * 1e-6], 2 + n % 10) for n in range(near_copies)
    ]
    expected_clusters = Counter(
        (10_000 + n, near_copies // 10 - 1, 10_000 + n % 10, n < 10)
        for n in range(near_copies)
    )
    missed = (
        collect_near_duplicates(spark, rows + cluster_rows, window=16)
        - brute_force_near_duplicates(rows)
        - expected_clusters
    )
    assert all(n_links == 0 for _, n_links, *_ in missed)
    assert len(missed) <= 0.01 * 400


def test_invalid_vectors_and_mismatched_labels_or_dimensions_have_no_matches(spark):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2 + [[1.0, 2.0], [1.0, 2.0, 0.0]]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [(20, [1.0, 2.0], 2), (21, [1.0, 2.0], None), (22, [1.0, 2.0], None)]
    assert collect_near_duplicates(spark, rows) == Counter(
        (vec_id, 0, vec_id, True) for vec_id, *_ in rows
    )


def test_handles_extreme_magnitudes_duplicate_rows_and_null_ids(spark):
    rows = [
        (3, [1e200, 2e200], 1),
        (2, [1e-200, 2e-200], 1),
        (None, [1.0, 2.0], 1),
        *[(7, [1.0, 0.0], 1)] * 2,
    ]
    expected = [
        (3, 2, 2, False),
        (2, 2, 2, True),
        (None, 2, 2, False),
        (7, 1, 7, True),
        (7, 1, 7, True),
    ]
    assert collect_near_duplicates(spark, rows) == Counter(expected)


def test_handles_empty_input_and_column_name_collisions(spark):
    assert collect_near_duplicates(spark, []) == Counter()
    colliding_columns = [
        f"'x' AS {name}"
        for name in ("id", "vector", "point", "node", "n_links", "kept")
    ]
    vectors = spark.range(2).selectExpr(
        "id AS vec_id", "array(1.0F) AS embedding", "'a' AS label", *colliding_columns
    )
    assert sorted(find_near_duplicate_vectors(vectors).collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
    ]


def test_num_passes_grows_slowly_with_largest_label_size():
    passes = [
        estimate_num_passes(num_points, 0.98, 128, 1e-5)
        for num_points in (100, 10**4, 10**6, 10**9)
    ]
    assert passes == sorted(passes)
    assert passes[0] == 1 and passes[-1] < 60
