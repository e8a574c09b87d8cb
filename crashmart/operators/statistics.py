"""Exact summary statistics for numeric columns, including high-cardinality ones.

Continuous columns are never fully sorted or shuffled. The first scan aggregates values into narrow bands
(histogram bins). A second scan fetches only the bands that contain a quartile and more than one distinct value.
Every other band is represented by its minimum, weighted by its count, which preserves all ranks.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    try_divide,
)

from crashmart.operators.columns import (
    select_as_doubles,
    complete_column_report,
    melt,
    numeric_columns,
    sum_measures,
)
from crashmart.operators.frequencies import QUARTILES, quantiles
from crashmart.sources.workspace import checkpoint

# Values are binned by rounding to this many significant bits, giving about a million possible bands.
_BAND_BITS = 9
# Larger magnitudes would overflow during rounding, so they are clamped into the outermost bands.
_MAX_BANDED_VALUE = 1e290


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``n``, ``missing``, mean, sample stddev, min, max and interpolated quartiles for each numeric column.

    Null and NaN count as missing.
    """
    columns = numeric_columns(df) if columns is None else columns
    bands = checkpoint(_summarize_bands(_assign_bands(df, columns)))
    moments = bands.groupBy("column_name").agg(
        *sum_measures("n", "missing"),
        expr("max(mean) AS mean"),
        expr(
            "sqrt(try_divide(sum(n * (variance + pow(band_mean - mean, 2))), sum(n) - 1)) AS stddev"
        ),
        expr("min(low) AS min_value"),
        expr("max(high) AS max_value"),
    )
    quartiles = quantiles(
        _frequencies_near_quartiles(df, bands), ["column_name"], QUARTILES
    ).drop("n")
    summary = moments.join(broadcast(quartiles), "column_name", "left")
    return complete_column_report(summary, columns, zeros=["n", "missing"]).select(
        "column_name",
        "n",
        "missing",
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _assign_bands(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns and compute each value's ``band`` by order-preserving rounding (Veltkamp splitting)."""
    clamped = least(greatest("value", lit(-_MAX_BANDED_VALUE)), lit(_MAX_BANDED_VALUE))
    scaled = clamped * float(2 ** (53 - _BAND_BITS) + 1)
    return melt(select_as_doubles(df, columns), columns).withColumn(
        "band", scaled - (scaled - clamped)
    )


def _summarize_bands(banded_values: DataFrame) -> DataFrame:
    """Compute per-band statistics and the column ``mean``, flagging bands that need a second scan as ``unresolved``."""
    column_window = Window.partitionBy("column_name")
    contains_quartile = reduce(
        operator.or_, map(_contains_quantile, QUARTILES.values())
    )
    return (
        banded_values.groupBy("column_name", "band")
        .agg(
            expr("count(value) AS n"),
            expr("count_if(value IS NULL) AS missing"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("IF(min(value) = max(value), min(value), avg(value)) AS band_mean"),
            expr("var_pop(value) AS variance"),
        )
        .withColumns(
            {
                "running_total": F.sum("n").over(column_window.orderBy("band")),
                "total": F.sum("n").over(column_window),
                "weighted_sum": expr("sum(n * band_mean)").over(column_window),
            }
        )
        .withColumn("mean", try_divide("weighted_sum", "total"))
        .withColumn("unresolved", expr("n > 0 AND low < high") & contains_quartile)
    )


def _contains_quantile(probability: float) -> Column:
    position = (col("total") - 1) * probability
    band_end = col("running_total")
    return (band_end > floor(position)) & (band_end - col("n") <= ceil(position))


def _frequencies_near_quartiles(df: DataFrame, bands: DataFrame) -> DataFrame:
    """Build a frequency table that is exact within the unresolved bands (at most six per column)."""
    coarse_frequencies = bands.filter("n > 0 AND NOT unresolved").selectExpr(
        "column_name", "low AS value", "n AS frequency"
    )
    unresolved = bands.filter("unresolved").select("column_name", "band")
    unresolved_columns = sorted({band.column_name for band in unresolved.collect()})
    if not unresolved_columns:
        return coarse_frequencies
    exact_values = _assign_bands(df, unresolved_columns).join(
        broadcast(unresolved), ["column_name", "band"], "semi"
    )
    return coarse_frequencies.union(
        exact_values.groupBy("column_name", "value").count()
    )
