from collections import Counter

import numpy as np

from crashmart.models.profiles import crash_profiles
from crashmart.operators.clustering import fit_profiles
from crashmart.operators.columns import create_small_dataframe
from crashmart.schema import CIRCUMSTANCE_COLUMNS


def get_column_modes(features):
    """Return the mode of each column, breaking ties in ascending order with nulls first."""
    column_counts = map(Counter, features.T)
    return [
        min(counts, key=lambda value: (-counts[value], value is not None, value))
        for counts in column_counts
    ]


def test_clustering_converges_and_beats_single_cluster_baseline(
    spark, sample_dir, tmp_path, typed
):
    result = (
        crash_profiles(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("id")
        .loc[typed.index]
    )
    features = typed[list(CIRCUMSTANCE_COLUMNS)].to_numpy()
    profiles = {
        cluster: get_column_modes(features[result.cluster == cluster])
        for cluster in set(result.cluster)
    }
    assigned_distances = (
        features != [profiles[cluster] for cluster in result.cluster]
    ).sum(axis=1)
    min_distances = np.min(
        [(features != profile).sum(axis=1) for profile in profiles.values()], axis=0
    )
    assert set(profiles) <= set(range(1, 9))
    assert (
        result.mismatches.tolist()
        == assigned_distances.tolist()
        == min_distances.tolist()
    )
    assert (
        assigned_distances.sum() <= 0.8 * (features != get_column_modes(features)).sum()
    )

    stored = spark.read.parquet(str(tmp_path / "profiles")).collect()
    sizes = Counter(result.cluster)
    assert {cluster: rest for cluster, *rest in stored} == {
        c: [sizes[c], *profiles[c]] for c in profiles
    }


def test_profiles_are_independent_of_partitioning_and_treat_null_as_category(spark):
    patterns = create_small_dataframe(
        spark,
        [(None, None, 5), ("a", "b", 4), ("a", "c", 1)],
        "x STRING, y STRING, n INT",
    )
    fitted = [
        fit_profiles(patterns.repartition(partitions), ["x", "y"], "n", clusters=2)
        for partitions in (1, 3)
    ]
    assert fitted[0] == fitted[1]
    assert set(fitted[0].values()) == {(None, None), ("a", "b")}


def test_seeding_finds_small_distant_cluster_among_many_patterns(spark):
    majority_df = spark.range(6000).selectExpr(
        "string(id) AS x", *(f"'a' AS {name}" for name in "pqrs"), "1 AS n"
    )
    distant_df = spark.range(1).selectExpr(
        *(f"'z' AS {name}" for name in "xpqrs"), "300 AS n"
    )
    assert ("z",) * 5 in fit_profiles(
        majority_df.union(distant_df), list("xpqrs"), "n", clusters=2
    ).values()
