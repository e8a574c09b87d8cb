"""Statistics for box plots, histograms and density curves.

Each function takes a frequency table of numeric columns (``column_name``, ``value``, ``frequency``).
Broadcast tables have only one row per column.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from crashmart.operators.columns import complete_column_report, sum_measures
from crashmart.operators.frequencies import QUARTILES, mean, quantiles
from crashmart.operators.sizing import materialize
from crashmart.sources.workspace import checkpoint

# Maximum whisker length, as a multiple of the interquartile range (IQR).
WHISKER_IQR_MULTIPLIER = 1.5
# Curve heights below this are reported as 0.
NEGLIGIBLE_HEIGHT = 1e-9


def box_stats(frequencies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, quartiles, whiskers and the number of ``outliers`` for each column.

    Each whisker ends at the most extreme non-outlier value, and never inside the box.
    """
    stats = (
        _with_outlier_side(frequencies)
        .groupBy("column_name", "n", *QUARTILES)
        .agg(
            expr(
                "least(min(IF(side <=> 'low', NULL, double(value))), q1) AS whisker_low"
            ),
            expr(
                "greatest(max(IF(side <=> 'high', NULL, double(value))), q3) AS whisker_high"
            ),
            expr("sum(IF(side IS NULL, 0, frequency)) AS outliers"),
        )
    )
    return complete_column_report(stats, columns, zeros=["n", "outliers"])


def box_outliers(frequencies: DataFrame) -> DataFrame:
    """Return each distinct value beyond the whiskers, with its ``side`` (low or high) and frequency."""
    outliers = _with_outlier_side(frequencies).filter("side IS NOT NULL")
    return outliers.selectExpr(
        "column_name", "value AS outlier_value", "side", "frequency"
    )


def histogram(frequencies: DataFrame, bins: int = 30) -> DataFrame:
    """Count values in equal-width bins from each column's minimum to its maximum, including empty bins.

    Upper edges are exclusive, except for the last bin. A constant column uses the range value +/- 0.5.
    """
    frequencies = checkpoint(frequencies)
    ranges = frequencies.groupBy("column_name").agg(
        expr("min(value) - IF(min(value) = max(value), 0.5D, 0D) AS low"),
        expr(
            "IF(min(value) = max(value), 1D, double(max(value)) - min(value)) AS span"
        ),
    )
    low, span = col("low"), col("span")
    # Multiply before dividing so rounding error does not put an integer on a bin edge into the previous bin.
    bin_index = least(floor((col("value") - low) * bins / span), lit(bins - 1))
    binned_df = frequencies.join(broadcast(ranges), "column_name").withColumn(
        "bin", bin_index
    )
    empty_bins = ranges.withColumn("bin", _explode_range(bins)).withColumn(
        "frequency", lit(0)
    )
    return (
        empty_bins.unionByName(binned_df.drop("value"))
        .groupBy("column_name", "low", "span", "bin")
        .agg(*sum_measures("frequency"))
        .select(
            "column_name",
            "bin",
            (low + col("bin") * span / bins).alias("bin_low"),
            (low + (col("bin") + 1) * span / bins).alias("bin_high"),
            "frequency",
        )
    )


def density_curve(
    frequencies: DataFrame, points: int = 200, bins: int = 30
) -> DataFrame:
    """Compute a Gaussian kernel density estimate over all values, scaled to overlay a histogram with ``bins`` bins.

    The bandwidth follows Scott's rule. Columns with fewer than two distinct values are omitted.
    """
    frequencies = checkpoint(frequencies)
    means = frequencies.groupBy("column_name").agg(mean())
    variance = expr(
        "try_divide(sum(frequency * pow(value - mean, 2)), sum(frequency) - 1)"
    )
    kde_params = (
        frequencies.join(broadcast(means), "column_name")
        .groupBy("column_name")
        .agg(
            expr("double(min(value)) AS low"),
            expr("double(max(value)) - min(value) AS span"),
            (sqrt(variance) * F.pow(F.sum("frequency"), -1 / 5)).alias("bandwidth"),
        )
        .filter("span > 0")
    )
    kernel_sum = expr(
        "sum(frequency * exp(-0.5D * pow((x - value) / bandwidth, 2))) / bandwidth"
    )
    height = kernel_sum / math.sqrt(2 * math.pi) * col("span") / bins
    return (
        frequencies.join(broadcast(kde_params), "column_name")
        .withColumn("point", _explode_range(points))
        .withColumn("x", col("low") + col("point") * col("span") / (points - 1))
        .groupBy("column_name", "point", "x", "bandwidth", "span")
        .agg(when(height < NEGLIGIBLE_HEIGHT, 0.0).otherwise(height).alias("height"))
        .drop("span")
    )


def _with_outlier_side(frequencies: DataFrame) -> DataFrame:
    """Add each column's quartiles and an outlier ``side``: low, high, or null for values within the whiskers."""
    materialized = materialize(frequencies)
    quartiles = quantiles(materialized, ["column_name"], QUARTILES)
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    side = when(value < q1 - max_whisker_length, "low").when(
        value > q3 + max_whisker_length, "high"
    )
    return materialized.df.join(broadcast(quartiles), "column_name").withColumn(
        "side", side
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))
