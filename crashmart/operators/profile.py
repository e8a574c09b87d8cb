"""Data profiling for any table. The number of scans does not depend on the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    expr,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from crashmart.functions.names import quoted
from crashmart.operators.columns import (
    columns_of_type,
    complete_column_report,
    missing_to_null,
    sum_or_zero,
    summarize_columns,
    union_all,
)
from crashmart.operators.duplicates import (
    count_occurrences,
    count_duplicates,
    group_rows,
    split_duplicate_candidates,
)
from crashmart.operators.frequencies import text_frequencies
from crashmart.operators.joins import lookup
from crashmart.operators.ordering import add_row_number
from crashmart.operators.sizing import SizedTable, materialize


def preview(df: DataFrame, key: str, rows: int = 10) -> DataFrame:
    """Return the rows with the lowest values of a unique key, numbered from 1 in ``row_no``.

    Each task keeps only its own lowest rows, which avoids a full sort.
    """
    keyed_row = struct(quoted(key), struct("*").alias("_row"))
    first_rows = (
        df.orderBy(quoted(key)).limit(rows).agg(collect_list(keyed_row).alias("rows"))
    )
    numbered = first_rows.select(posexplode(array_sort("rows")).alias("place", "entry"))
    return numbered.selectExpr("place + 1L AS row_no", "entry._row.*")


def table_size(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count``, ``column_count`` and ``cell_count``."""
    return df.agg(*_size_columns(count("*"), len(df.columns)))


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_all(
        table.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in tables.items()
    )


def time_range(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the ``earliest`` and ``latest`` value of a column."""
    return df.agg(*_time_range_aggs(column))


def overview(
    df: DataFrame, time_column: str | None = None, id_column: str = "id"
) -> DataFrame:
    """Return one row with the table's size, time range and duplicate counts.

    ``duplicate_rows`` compares all columns. ``duplicates_without_id`` ignores the id column, if present,
    because a generated id makes every row unique.
    """
    duplicates_without_id = _count_duplicates_without_id(df, id_column)
    duplicates_with_id = (
        _count_duplicates_with_id(df, id_column)
        if id_column in df.columns
        else duplicates_without_id
    )
    return df.agg(
        *_size_columns(count("*"), len(df.columns)),
        *(_time_range_aggs(time_column) if time_column else []),
        lit(duplicates_with_id).cast("bigint").alias("duplicate_rows"),
        lit(duplicates_without_id).cast("bigint").alias("duplicates_without_id"),
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's one-based ``ordinal``, its ``data_type``, and its ``non_null`` and ``null_rows`` counts.

    NaN counts as null.
    """
    row_count = count("*")
    counts = summarize_columns(
        missing_to_null(df), df.columns, non_null=count, rows=lambda _: row_count
    )
    ordinal = array_position(lit(df.columns), col("column_name"))
    data_type = element_at(lit([dtype for _, dtype in df.dtypes]), ordinal.cast("int"))
    return counts.select(
        "column_name",
        ordinal.alias("ordinal"),
        data_type.alias("data_type"),
        "non_null",
        expr("rows - non_null AS null_rows"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's null count as ``null_rows``. NaN counts as null."""
    return summarize_columns(
        missing_to_null(df), df.columns, null_rows=lambda value: count_if(isnull(value))
    )


def null_patterns(df: DataFrame) -> DataFrame:
    """Return each combination of ``missing_columns``, listed in schema order, with its ``frequency``."""
    null_flags = missing_to_null(df).select(
        *(isnull(quoted(name)).alias(name) for name in df.columns)
    )
    null_columns = array(*(when(col(quoted(name)), name) for name in df.columns))
    patterns = count_occurrences(null_flags, df.columns, "_copies")
    return patterns.select(
        array_compact(null_columns).alias("missing_columns"),
        col("_copies").alias("frequency"),
    )


def count_distinct_values(frequencies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact ``distinct_values`` count from a frequency table."""
    counts = count_occurrences(frequencies, ["column_name"], "distinct_values")
    return complete_column_report(counts, columns, zeros=["distinct_values"])


def rank_values(frequencies: DataFrame | SizedTable) -> DataFrame:
    """Add a per-column ``frequency_rank`` to a text frequency table, by descending frequency and then by value."""
    ranked = add_row_number(
        frequencies, ["column_name"], [desc("frequency"), "value"], "frequency_rank"
    )
    return ranked.withColumnRenamed("value", "value_text")


def value_counts(df: DataFrame) -> DataFrame:
    """Return the frequency and per-column rank of each value in every string and numeric column."""
    return rank_values(
        text_frequencies(df, columns_of_type(df, StringType, NumericType))
    )


def _count_duplicates_without_id(df: DataFrame, id_column: str) -> int:
    """Count duplicates, ignoring the id. Only rows sharing a hash can be equal, so only those are shuffled in full."""
    columns = [name for name in df.columns if name != id_column]
    split = split_duplicate_candidates(df, columns)
    counts = group_rows(
        split.candidates, columns, count("*").alias("_copies"), sizes=split.sizes
    )
    return counts.agg(sum_or_zero(col("_copies") - 1)).first()[0]


def _count_duplicates_with_id(df: DataFrame, id_column: str) -> int:
    """Count duplicates across all columns. Only rows sharing an id can be equal, so only those are shuffled again."""
    duplicate_ids = materialize(count_occurrences(df, [id_column]).filter("copies > 1"))
    if not duplicate_ids.rows:
        return 0
    return count_duplicates(
        lookup(df, duplicate_ids, [id_column], "semi", nulls_match=True)
    ).first()[0]


def _size_columns(rows: Column, columns: int) -> list[Column]:
    column_count = lit(columns).cast("bigint")
    return [
        rows.alias("row_count"),
        column_count.alias("column_count"),
        (rows * columns).alias("cell_count"),
    ]


def _time_range_aggs(column: str) -> list[Column]:
    return [
        F.min(quoted(column)).alias("earliest"),
        F.max(quoted(column)).alias("latest"),
    ]
