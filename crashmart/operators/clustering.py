"""Deterministic k-modes clustering of categorical data (Huang, 1998)."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    from_json,
    least,
    lit,
    log,
    pmod,
    posexplode,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from crashmart.functions.names import as_column, quoted
from crashmart.operators.columns import melt, project
from crashmart.operators.frequencies import mode
from crashmart.operators.partitioning import row_hash

# A Profile holds one value per column; Profiles maps each cluster ID to its centroid.
type Profile = tuple[str | None, ...]
type Profiles = Mapping[int, Profile]

_TRIALS_PER_SEED = 24
_DRAW_RESOLUTION = 2**40


def fit_profiles(
    df: DataFrame, columns: Sequence[str], weight: str, clusters: int
) -> Profiles:
    """Fit k-modes and return each cluster's profile (its per-column modes), keyed by 1-based cluster ID.

    ``df`` must be a materialized table of distinct rows with string values. Each iteration assigns rows to
    their nearest profile and recomputes the profiles. Convergence is guaranteed because each update either
    reduces the total Hamming distance or resolves a tie to a lower value. Empty clusters are dropped.
    """
    profiles = _select_seeds(df, columns, weight, clusters)
    while profiles:
        modes = (
            melt(
                assign_clusters(df, columns, profiles),
                columns,
                keep=["cluster", weight],
            )
            .groupBy("cluster", "column_name", "value")
            .agg(F.sum(weight).alias("frequency"))
            .groupBy("cluster", "column_name")
            .agg(mode())
        )
        mode_lookup = {
            (row.cluster, row.column_name): row.mode for row in modes.collect()
        }
        updated = {
            cluster: tuple(mode_lookup[cluster, name] for name in columns)
            for cluster, _ in sorted(mode_lookup)
        }
        if updated == profiles:
            break
        profiles = updated
    return profiles


def assign_clusters(
    df: DataFrame, columns: Sequence[str], profiles: Profiles
) -> DataFrame:
    """Add the nearest ``cluster`` (lowest ID on ties) and the Hamming distance to its profile as ``mismatches``."""

    @cache
    def mismatch_indicator(column: str, value: str | None) -> Column:
        # Summing doubles needs no overflow checks, which keeps the generated code small.
        return when(as_column(column).eqNullSafe(value), 0.0).otherwise(1.0)

    mismatches = (
        sum(map(mismatch_indicator, columns, profiles[cluster]))
        for cluster in sorted(profiles)
    )
    distances = array(*mismatches).cast("array<int>")
    min_distance = array_min("_distances")
    nearest = try_element_at(
        lit(sorted(profiles)), array_position("_distances", min_distance).cast("int")
    )
    return (
        df.withColumn("_distances", distances)
        .withColumns(
            {
                "cluster": nearest.cast("bigint"),
                "mismatches": min_distance.cast("bigint"),
            }
        )
        .drop("_distances")
    )


def _select_seeds(
    df: DataFrame, columns: Sequence[str], weight: str, clusters: int
) -> Profiles:
    """Select initial profiles with greedy k-means++ seeding (Arthur and Vassilvitskii, 2007).

    Each step samples candidates from the full table in proportion to row weight times distance to the nearest
    existing seed, then picks the one that minimizes the total weighted distance over all rows.
    """

    def hamming_distance(profile: Column) -> Column:
        return sum(
            (~as_column(name).eqNullSafe(profile[index])).cast("int")
            for index, name in enumerate(columns)
        )

    seeds: dict[int, Profile] = {}
    total_cost = F.sum(
        as_column(weight) * least("_so_far", hamming_distance(col("_candidate")))
    )
    for cluster in range(1, clusters + 1):
        min_distance = coalesce(
            array_min(transform(_profiles_literal(seeds.values()), hamming_distance)),
            lit(len(columns)),
        )
        with_distance = df.withColumn("_so_far", min_distance)
        candidates = _sample_weighted(
            with_distance.filter("_so_far > 0"),
            columns,
            as_column(weight) * col("_so_far"),
            seed=cluster,
        )
        if not candidates:
            break
        trials = with_distance.select(
            "*", posexplode(_profiles_literal(candidates)).alias("_trial", "_candidate")
        )
        best_index, _ = min(
            trials.groupBy("_trial").agg(total_cost).collect(),
            key=lambda trial: trial[::-1],
        )
        seeds[cluster] = candidates[best_index]
    return seeds


def _sample_weighted(
    df: DataFrame, columns: Sequence[str], weight: Column, seed: int
) -> list[Profile]:
    """Draw a deterministic weighted sample without replacement (Efraimidis and Spirakis, 2006)."""
    uniform = (
        pmod(xxhash64(lit(seed), row_hash(columns)), _DRAW_RESOLUTION) + 0.5
    ) / _DRAW_RESOLUTION
    sample_df = df.orderBy(-log(uniform) / weight, *map(quoted, columns)).limit(
        _TRIALS_PER_SEED
    )
    return [tuple(row) for row in project(sample_df, columns).collect()]


def _profiles_literal(profiles: Iterable[Profile]) -> Column:
    """Encode profiles as a single literal so the generated code does not depend on their values."""
    return from_json(lit(json.dumps(list(profiles))), "ARRAY<ARRAY<STRING>>")
