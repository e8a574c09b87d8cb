"""Approximate statistics using one scan and fixed memory per column, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from crashmart.functions.names import ColumnOrName, as_column
from crashmart.operators.columns import (
    select_as_doubles,
    complete_column_report,
    melt,
    summarize_columns,
    sum_measures,
)
from crashmart.operators.frequencies import QUARTILES

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_KLL_SIZE_TIMES_ERROR = 16
# The square root of one million, roughly the number of tasks needed to scan 100 TB.
_NUM_MERGE_GROUPS = 1000


def distinct_sketch(value: ColumnOrName) -> Column:
    """Return an aggregate expression that builds a mergeable HyperLogLog sketch of the non-null values.

    Values are hashed first because the sketch supports only a few types and would skip empty strings.
    """
    value = as_column(value)
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _REGISTER_BITS)


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count ``n`` and an ``estimate`` of its distinct count."""
    partial_aggs = summarize_columns(
        _with_merge_group(df), columns, by=["_merger"], n=count, sketch=distinct_sketch
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate")
    return complete_column_report(
        partial_aggs.groupBy("column_name").agg(*sum_measures("n"), estimate),
        columns,
        ["n", "estimate"],
    )


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return each column's exact ``n``, min and max, and quartiles with a rank error of at most ``rank_error * n``.

    The KLL sketch is sized for a fifth of that error at 99% confidence, so exceeding the bound is extremely unlikely.
    """
    sketch_size = math.ceil(_KLL_SIZE_TIMES_ERROR / rank_error)
    partial_aggs = summarize_columns(
        _with_merge_group(select_as_doubles(df, columns)),
        columns,
        by=["_merger"],
        n=count,
        low=F.min,
        high=F.max,
        sketch=lambda value: kll_sketch_agg_double(value, sketch_size),
    )
    merged_sketch = call_function(
        "kll_merge_agg_double", col("sketch"), lit(sketch_size)
    )
    quartiles = (
        when(
            F.sum("n") > 0,
            kll_sketch_get_quantile_double(merged_sketch, lit(probability)),
        ).alias(name)
        for name, probability in QUARTILES.items()
    )
    summary = partial_aggs.groupBy("column_name").agg(
        *sum_measures("n"),
        F.min("low").alias("min_value"),
        *quartiles,
        F.max("high").alias("max_value"),
    )
    return complete_column_report(summary, columns, ["n"])


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return the frequent values of string columns, with the non-null count ``n`` and a frequency ``estimate``.

    Includes every value that occurs at least ``min_support * n`` times, and none below half that threshold.
    The sketch is sized so that its worst-case error stays under a quarter of ``min_support``.
    """
    top_k = round(2 / min_support)
    max_items_tracked = round(30 / min_support)
    top_values = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
    )
    return (
        melt(_with_merge_group(df), columns, keep=["_merger"])
        .filter("value IS NOT NULL")
        .groupBy("column_name", "_merger")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(*sum_measures("n"), top_values)
        .select("column_name", "n", inline("top").alias("value_text", "estimate"))
        .filter(col("estimate") >= 0.75 * min_support * col("n"))
        .select("column_name", "value_text", "n", "estimate")
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add a grouping key for two-stage aggregation, so no single task has to merge all the sketches."""
    return df.withColumn("_merger", spark_partition_id() % _NUM_MERGE_GROUPS)
