"""Helpers for selecting, transforming and reshaping columns."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    get,
    inline,
    isnan,
    lit,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from crashmart.functions.names import as_column, quoted
from crashmart.functions.text import null_if_token

type ColumnFunction = Callable[[Column], Column]


def columns_of_type(
    df: DataFrame, *data_types: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns matching any of ``data_types``, in schema order."""
    return [
        c.name
        for c in df.schema
        if isinstance(c.dataType, data_types) and c.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of numeric columns, in schema order."""
    return columns_of_type(df, NumericType, exclude=exclude)


def group_by_type(df: DataFrame, columns: Iterable[str]) -> list[list[str]]:
    """Group column names into one list per data type."""
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[df.schema[name].dataType].append(name)
    return list(columns_by_type.values())


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns in the given order by exact name, including names with dots or spaces."""
    return df.selectExpr(*map(quoted, columns))


def rewrite(
    df: DataFrame, columns: Iterable[str], function: ColumnFunction
) -> DataFrame:
    """Replace each of ``columns`` with the result of applying ``function`` to it."""
    expressions = {name: function(as_column(name)) for name in columns}
    return df.withColumns(expressions) if expressions else df


def rewrite_in_loop(
    df: DataFrame, columns: Sequence[str], function: ColumnFunction
) -> DataFrame:
    """Like :func:`rewrite`, but for applying a large expression to many columns of the same type.

    The expression appears once, inside an array transform. Repeating it per column would make the generated
    code too large for the JVM to compile.
    """
    results = transform(array(*map(quoted, columns)), lambda value: function(value))
    expressions = {name: get("_results", index) for index, name in enumerate(columns)}
    return df.withColumn("_results", results).withColumns(expressions).drop("_results")


def transform_columns_if_present(
    df: DataFrame, functions: Mapping[str, ColumnFunction]
) -> DataFrame:
    """Apply each function to the column named by its key, skipping columns missing from ``df``."""
    expressions = {
        name: functions[name](as_column(name))
        for name in df.columns
        if name in functions
    }
    return df.withColumns(expressions) if expressions else df


def cast_columns(df: DataFrame, columns: Iterable[str], data_type: str) -> DataFrame:
    """Cast ``columns`` to ``data_type``, leaving other columns unchanged."""
    return rewrite(df, columns, lambda value: value.cast(data_type))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, resolving them by name."""
    types = {quoted(field.name): field.dataType.simpleString() for field in schema}
    return df.selectExpr(
        *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in types.items())
    )


def missing_to_null(
    df: DataFrame, tokens: Collection[str] = (), exclude: Collection[str] = ()
) -> DataFrame:
    """Replace NaN in floating-point columns and ``tokens`` in string columns with null."""
    float_columns = columns_of_type(df, DoubleType, FloatType, exclude=exclude)
    without_nan = rewrite(df, float_columns, lambda value: when(~isnan(value), value))
    if not tokens:
        return without_nan
    string_columns = columns_of_type(df, StringType, exclude=exclude)
    return rewrite(
        without_nan, string_columns, partial(null_if_token, tokens=lit(list(tokens)))
    )


def select_as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given numeric columns as doubles, replacing NaN with null."""
    return cast_columns(missing_to_null(project(df, columns)), columns, "double")


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, with ``keep`` as ID columns. Nulls are preserved."""
    return df.unpivot(
        list(map(quoted, keep)), list(map(quoted, columns)), "column_name", "value"
    )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    **aggregates: ColumnFunction,
) -> DataFrame:
    """Compute the named aggregates per ``by`` group and ``column_name`` in one scan, without shuffling input rows."""
    values = list(map(as_column, columns))
    agg_arrays = (
        array(*map(aggregate, values)).alias(name)
        for name, aggregate in aggregates.items()
    )
    summary = df.groupBy(*by).agg(lit(list(columns)).alias("column_name"), *agg_arrays)
    return summary.select(*by, inline(arrays_zip("column_name", *aggregates)))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a fitted model. Uses Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def complete_column_report(
    report: DataFrame, columns: Sequence[str], zeros: Sequence[str] = ()
) -> DataFrame:
    """Add missing rows to a report with at most one row per column, using 0 for ``zeros`` and null elsewhere."""
    names_df = create_small_dataframe(
        report.sparkSession, zip(columns), "column_name STRING"
    )
    return names_df.join(broadcast(report), "column_name", "left").fillna(
        0, list(zeros)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_measures(*measures: str) -> list[Column]:
    """Return sum expressions that roll up measures from a finer grain, preserving their names."""
    return [F.sum(quoted(name)).alias(name) for name in measures]


def sum_or_zero(value: Column | str) -> Column:
    """Return a sum expression that yields 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
