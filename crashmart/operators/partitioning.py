"""Key-based partitioning of wide rows, with a partition count that scales with the row count.

Spark sizes tasks by compressed bytes, and a report is about 30 times larger in memory than in Parquet.
A task that groups or sorts its entire input can therefore need gigabytes of memory.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, isnull, when, xxhash64

from crashmart.functions.names import quoted
from crashmart.operators.columns import sum_or_zero
from crashmart.session import get_rows_per_task

_SAMPLED_ROWS_PER_TASK = 100
# A key is hot if its row count exceeds this fraction of the target rows per task.
_HOT_KEY_THRESHOLD = 0.25
# Up to this many partitions, Spark writes a shuffle without buffering its rows. To stay within that limit,
# tasks may grow to a few times their target size.
_UNBUFFERED_PARTITIONS, _MOST_GROWTH = 200, 5


class SkewSplit(NamedTuple):
    """A table split into two parts with disjoint keys. ``hot`` is None if there are no hot keys."""

    ordinary: DataFrame
    hot: DataFrame | None


class KeyStats(NamedTuple):
    """The estimated number of ``rows`` to partition and the :func:`row_hash` of each hot key."""

    rows: float
    hot_hashes: list[int]


def partition_by_key(
    df: DataFrame, key: Sequence[str], sizes: KeyStats | None = None
) -> SkewSplit:
    """Partition a table for aggregations or windows whose grouping columns include ``key``.

    The ``ordinary`` rows are shuffled by key into partitions of bounded size, unless the table fits in one task.
    Rows with ``hot`` keys are not repartitioned, so they can be aggregated map-side before a shuffle. If omitted,
    ``sizes`` is estimated from a sample. It only affects partitioning: every row ends up in exactly one part.
    """
    row_count, hot_hashes = sizes or estimate_key_stats(df, key)
    if row_count <= get_rows_per_task(df.sparkSession):
        return SkewSplit(df, None)
    is_hot = row_hash(key).isin(hot_hashes)
    ordinary = df.filter(~is_hot).repartition(
        _choose_num_partitions(df.sparkSession, row_count), *map(quoted, key)
    )
    return SkewSplit(ordinary, df.filter(is_hot) if hot_hashes else None)


def estimate_key_stats(df: DataFrame, key: Sequence[str]) -> KeyStats:
    """Estimate a table's row count and hot keys from a sample."""
    rows_per_task = get_rows_per_task(df.sparkSession)
    key_hash = row_hash(key)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    key_counts = (
        df.sample(fraction, seed=0)
        .groupBy(key_hash.alias("hash"))
        .agg((count("*") / fraction).alias("rows"))
    )
    hot_hash = when(col("rows") > _HOT_KEY_THRESHOLD * rows_per_task, col("hash"))
    return KeyStats(
        *key_counts.agg(sum_or_zero("rows"), collect_list(hot_hash)).first()
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, it is sensitive to which columns are null."""
    names = list(map(quoted, columns))
    return xxhash64(*names, *map(isnull, names))


def _choose_num_partitions(spark: SparkSession, row_count: float) -> int:
    parallelism = spark.sparkContext.defaultParallelism
    target_partitions = row_count / get_rows_per_task(spark)
    return math.ceil(
        max(
            parallelism,
            min(target_partitions, _UNBUFFERED_PARTITIONS),
            target_partitions / _MOST_GROWTH,
        )
    )
