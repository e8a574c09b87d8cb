"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson, Rim and Lee, VLDB 2019).

A sketch counts non-negative values in buckets whose bounds grow geometrically, and is stored as a table of
``bucket`` and ``n`` per group. Merging sums the counts, so sketches from different tasks, groups or days can be
combined in any order with no additional error. A group has a few hundred buckets regardless of its row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    log,
    size,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Lower than the bucket of any positive double, so its estimated value underflows to zero.
_ZERO_BUCKET = -(2**20)


def sketch(df: DataFrame, group_columns: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch per group from its non-null values."""
    bucket = when(
        value > 0, ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_columns, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_columns``, summing their bucket counts."""
    return sketches.groupBy(*group_columns, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_columns: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return each group's count ``n`` and one quantile column per entry in ``levels``.

    Each column estimates the smallest value whose cumulative fraction is at least the given level.
    """

    def estimate_quantile(level: float) -> Column:
        def accumulate_to_rank(acc: Column, entry: Column) -> Column:
            return when(
                acc.n < level * col("n"), entry.withField("n", acc.n + entry.n)
            ).otherwise(acc)

        quantile_entry = aggregate(
            F.slice("buckets", 2, size("buckets")),
            col("buckets")[0],
            accumulate_to_rank,
        )
        return (
            2
            * F.pow(_BUCKET_GROWTH_FACTOR, quantile_entry.bucket)
            / (_BUCKET_GROWTH_FACTOR + 1)
        )

    buckets = sort_array(collect_list(struct("bucket", "n"))).cast(
        "ARRAY<STRUCT<bucket: BIGINT, n: BIGINT>>"
    )
    histograms = (
        sketches.groupBy(*group_columns)
        .agg(F.sum("n").alias("n"), buckets.alias("buckets"))
        .filter("n > 0")
    )
    return histograms.select(
        *group_columns,
        "n",
        *(estimate_quantile(level).alias(name) for name, level in levels.items())
    )
