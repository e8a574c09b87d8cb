"""Frequency tables and the exact statistics derived from them.

A frequency table has grouping columns, a ``value`` and its ``frequency``. Values are counted first so that
hot values are partially aggregated before any shuffle or sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when

from crashmart.operators.columns import (
    cast_columns,
    group_by_type,
    melt,
    missing_to_null,
    union_all,
)
from crashmart.operators.ordering import add_running_totals
from crashmart.operators.sizing import SizedTable

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}


def value_frequencies(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count each value per ``by`` group and ``column_name`` in a single scan, skipping null and NaN.

    The columns must have a common type. ``weight`` names a column of row counts for pre-aggregated input.
    """
    melted_df = missing_to_null(
        melt(df, columns, [*by, weight] if weight else by), exclude=by
    )
    frequency = F.sum(weight) if weight else count("*")
    return (
        melted_df.filter("value IS NOT NULL")
        .groupBy(*by, "column_name", "value")
        .agg(frequency.alias("frequency"))
    )


def text_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a frequency table for columns of mixed types, casting values to strings after counting."""
    tables = (
        value_frequencies(df, type_group) for type_group in group_by_type(df, columns)
    )
    return union_all(cast_columns(table, ["value"], "string") for table in tables)


def mode() -> Column:
    """Return an aggregate expression for the mode of a frequency table, choosing the lowest value on ties."""
    return expr("min(struct(-frequency, value)).value AS mode")


def mean() -> Column:
    """Return an aggregate expression for the frequency-weighted mean."""
    return expr("sum(double(value) * frequency) / sum(frequency) AS mean")


def quantiles(
    frequencies: DataFrame | SizedTable,
    group_keys: Sequence[str],
    probabilities: Mapping[str, float],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the count ``n``, exact quantiles at ``probabilities`` and the extra aggregates in ``also`` per group.

    Quantile p is interpolated linearly at position p * (n - 1) of the sorted values. Unlike Spark's
    ``percentile``, this never loads all values of a large group into one task.
    """
    cumulative_df = add_running_totals(
        frequencies, group_keys, ["value"], col("frequency")
    )
    quantile_exprs = [
        _interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_df.groupBy(*group_keys).agg(
        F.sum("frequency").alias("n"), *quantile_exprs, *also
    )


def _interpolate_quantile(probability: float) -> Column:
    position = (col("group_total") - 1) * probability
    cumulative_count = col("running_total")
    value = col("value").cast("double")
    lower = F.min(when(cumulative_count > floor(position), value))
    upper = F.min(when(cumulative_count > ceil(position), value))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )
