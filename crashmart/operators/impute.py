"""Mode and median imputation of missing values. Columns with no observed values are left unfilled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from crashmart.functions.names import quoted
from crashmart.operators.columns import (
    cast_columns,
    group_by_type,
    missing_to_null,
    union_all,
)
from crashmart.operators.frequencies import MEDIAN, mode, quantiles, value_frequencies
from crashmart.session import run_concurrently


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``column_name`` and its ``mode`` as a string, choosing the lowest value on ties.

    Columns are grouped by data type before counting, so numeric values are compared numerically.
    """
    modes = (
        value_frequencies(df, type_group).groupBy("column_name").agg(mode())
        for type_group in group_by_type(df, columns)
    )
    return union_all(cast_columns(table, ["mode"], "string") for table in modes)


def group_modes(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return one row of column modes per group with any observed value, without collecting a group in one task."""
    modes = []
    for type_group in group_by_type(df, columns):
        mode_df = (
            value_frequencies(df, type_group, by)
            .groupBy(*by, "column_name")
            .agg(mode())
        )
        modes.append(
            mode_df.select(
                *by,
                *(
                    when(mode_df.column_name == c, mode_df["mode"]).alias(c)
                    for c in type_group
                )
            )
        )
    return (
        union_all(modes)
        .groupBy(*by)
        .agg(*(F.max(quoted(name)).alias(name) for name in columns))
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``column_name`` and its exact ``median``, averaging the two middle values for even counts."""
    return quantiles(value_frequencies(df, columns), ["column_name"], MEDIAN).drop("n")


def impute(
    df: DataFrame, by_mode: Sequence[str] = (), by_median: Sequence[str] = ()
) -> DataFrame:
    """Replace null and NaN with each column's mode or median.

    ``by_median`` columns are cast to double because a median can be fractional. One fill value per column is
    collected and applied as a literal, so the input rows are never shuffled.
    """
    modes, medians = run_concurrently(
        df.sparkSession,
        [
            lambda: dict(column_modes(df, by_mode).collect()) if by_mode else {},
            lambda: dict(column_medians(df, by_median).collect()) if by_median else {},
        ],
    )
    passthrough_columns = set(df.columns) - {*by_mode, *by_median}
    normalized_df = cast_columns(
        missing_to_null(df, exclude=passthrough_columns), by_median, "double"
    )
    fill_values = {
        name: lit(value).cast(normalized_df.schema[name].dataType)
        for name, value in (modes | medians).items()
    }
    return normalized_df.withColumns(
        {name: coalesce(quoted(name), value) for name, value in fill_values.items()}
    )
