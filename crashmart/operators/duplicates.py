"""Row-level duplicate detection and deduplication, using null-safe equality and exact string matching.

Rows are grouped rather than joined on their values, so hot keys are partially aggregated before the shuffle.
Most other rows are unique, so in large tables they are shuffled first and aggregated in tasks of bounded size.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, xxhash64

from crashmart.functions.names import quoted
from crashmart.operators.columns import (
    project,
    create_small_dataframe,
    sum_or_zero,
    union_all,
)
from crashmart.operators.joins import false_positive_rate, lookup, split_by_bitmap
from crashmart.operators.partitioning import (
    KeyStats,
    estimate_key_stats,
    partition_by_key,
    row_hash,
)
from crashmart.operators.sizing import materialize
from crashmart.session import get_rows_per_task

_HASH = "_screening_hash"


class DuplicateSplit(NamedTuple):
    """Rows known to be unique (``single``), duplicate ``candidates``, and the candidates' key stats (``sizes``)."""

    single: DataFrame
    candidates: DataFrame
    sizes: KeyStats


def split_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DuplicateSplit:
    """Separate rows known to be unique on ``columns`` from duplicate candidates. ``df`` should be cheap to rescan.

    Only row hashes are shuffled. A row whose hash occurs once is unique, but hashes can collide, so candidates
    still need a full comparison. All rows are returned as candidates if the table fits in one task, or if so
    many hashes repeat that most rows would remain candidates anyway.
    """
    key_stats = estimate_key_stats(df, columns)
    fallback = DuplicateSplit(df.limit(0), df, key_stats)
    if key_stats.rows <= get_rows_per_task(df.sparkSession):
        return fallback
    hashed_df = df.withColumn(_HASH, row_hash(columns))
    non_hot_hashes = hashed_df.select(_HASH).filter(
        ~col(_HASH).isin(key_stats.hot_hashes)
    )
    counts = group_rows(
        non_hot_hashes,
        [_HASH],
        count("*").alias("copies"),
        sizes=KeyStats(key_stats.rows, []),
    )
    duplicate_hashes = materialize(
        counts.filter("copies > 1"),
        copies=sum_or_zero("copies"),
        share=false_positive_rate(counts),
    )
    # Include false positives: unique rows whose bitmap bit collides with that of a duplicate hash.
    expected_candidates = (
        duplicate_hashes.metrics["copies"]
        + key_stats.rows * duplicate_hashes.metrics["share"]
    )
    if expected_candidates > key_stats.rows / 2:
        return fallback
    hot_hashes = create_small_dataframe(
        df.sparkSession, zip(key_stats.hot_hashes), f"{_HASH} BIGINT"
    )
    candidates_df, unique_df = split_by_bitmap(
        hashed_df, duplicate_hashes.df.select(_HASH).union(hot_hashes), [_HASH]
    )
    return DuplicateSplit(
        unique_df.drop(_HASH),
        candidates_df.drop(_HASH),
        KeyStats(expected_candidates, key_stats.hot_hashes),
    )


def group_rows(
    df: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    sizes: KeyStats | None = None,
) -> DataFrame:
    """Group by ``columns`` and compute any ``aggregates``. Intended for high-cardinality, nearly unique keys."""
    group_keys = list(map(quoted, columns))
    return union_all(
        (
            part.groupBy(*group_keys).agg(*aggregates)
            if aggregates
            else part.select(*group_keys).distinct()
        )
        for part in partition_by_key(df, columns, sizes)
        if part is not None
    )


def distinct_rows(
    df: DataFrame, columns: Sequence[str] | None = None, *, screen: bool = True
) -> DataFrame:
    """Return the distinct combinations of ``columns``, or distinct full rows by default.

    Full rows go through :func:`split_duplicate_candidates`, which avoids shuffling most of them at the cost of
    two extra scans. Pass ``screen=False`` if ``df`` may be expensive to recompute.
    """
    if columns:
        return project(df, columns).distinct()
    if not screen:
        return group_rows(df, df.columns)
    unique_df, candidates_df, key_stats = split_duplicate_candidates(df, df.columns)
    return group_rows(candidates_df, df.columns, sizes=key_stats).union(unique_df)


def count_occurrences(
    df: DataFrame, columns: Sequence[str], name: str = "copies"
) -> DataFrame:
    """Count rows per distinct combination of ``columns``, returning the count in the column ``name``."""
    return df.groupBy(*map(quoted, columns)).agg(count("*").alias(name))


def count_duplicates(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Return one row counting ``duplicate_rows`` beyond each first occurrence, ignoring the ``exclude`` columns."""
    counts = group_rows(
        df,
        [name for name in df.columns if name not in exclude],
        count("*").alias("_copies"),
    )
    return counts.agg(sum_or_zero(col("_copies") - 1).alias("duplicate_rows"))


def prefilter_existing_rows(
    existing_df: DataFrame, incoming_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows in ``existing_df`` that match ``incoming_df`` on ``columns``.

    A daily batch is small relative to the history. If its hashes can be broadcast, existing rows without a
    matching hash are filtered out during the scan and never shuffled.
    """
    hash_column = xxhash64(*map(quoted, columns)).alias("_hash")
    incoming_hashes = materialize(incoming_df.select(hash_column).distinct())
    if (
        incoming_hashes.is_small
        and project(incoming_df, columns).dtypes == project(existing_df, columns).dtypes
    ):
        return lookup(
            existing_df.select("*", hash_column), incoming_hashes, ["_hash"], "semi"
        ).drop("_hash")
    return existing_df


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows missing from ``existing_df``, comparing on all of its columns."""
    incoming_df = project(incoming_df, existing_df.columns)
    existing_df = prefilter_existing_rows(existing_df, incoming_df, existing_df.columns)
    combined_df = incoming_df.withColumn("_is_held", lit(False)).union(
        existing_df.withColumn("_is_held", lit(True))
    )
    grouped_df = group_rows(
        combined_df, existing_df.columns, bool_or("_is_held").alias("_is_held")
    )
    return grouped_df.filter("NOT _is_held").drop("_is_held")


def fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows, including duplicates."""
    return F.sum(row_hash(columns).cast("decimal(28, 0)"))
