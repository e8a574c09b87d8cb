"""Consecutive row ids for large tables, without shuffling or sorting the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from crashmart.operators.joins import lookup
from crashmart.operators.ordering import add_running_totals
from crashmart.operators.sizing import SizedTable, materialize
from crashmart.sources.workspace import checkpoint


def row_index_in_task() -> Column:
    """Return a zero-based, per-task counter that increments only for the rows on which it is evaluated."""
    return monotonically_increasing_id() % 2**33


def compute_split_offsets(
    sizes: SizedTable,
    split_columns: Sequence[str],
    size_column: str,
    within: Sequence[str] = (),
) -> SizedTable:
    """Compute the offset ``_before`` of each split (file or file block): the total size of the preceding splits.

    ``sizes`` has one row per split. Splits are ordered by ``split_columns``, and offsets restart in each ``within``
    group. A row's number is the offset plus its index in the split, so a retried task assigns the same numbers.
    """
    totals = add_running_totals(sizes, within, split_columns, col(size_column))
    return materialize(
        totals.select(
            *within,
            *split_columns,
            (col("running_total") - col(size_column)).alias("_before")
        )
    )


def assign_ids_in_storage_order(
    df: DataFrame, id_column: str = "id", *, after: int = 0, order: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive ids, starting at ``after + 1``, to the rows of a Parquet table in storage order.

    ``df`` must contain every row of the files it reads. Files are sorted by the ``order`` columns, which must be
    non-null and constant within a file, like partition columns.
    """
    indexed = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _place"
    )
    return _assign_ids_from_offsets(indexed, [*order, "_file"], id_column, after).drop(
        "_file"
    )


def assign_sequential_ids(
    df: DataFrame, id_column: str = "id", *, after: int = 0
) -> DataFrame:
    """Assign consecutive ids, starting at ``after + 1``, to any DataFrame. A checkpoint keeps the ids stable."""
    indexed = df.withColumns(
        {"_task": spark_partition_id(), "_place": row_index_in_task()}
    )
    return _assign_ids_from_offsets(
        checkpoint(indexed), ["_task"], id_column, after
    ).drop("_task")


def _assign_ids_from_offsets(
    indexed: DataFrame, split_columns: Sequence[str], id_column: str, after: int
) -> DataFrame:
    sizes = indexed.groupBy(*split_columns).agg(
        expr("count(*) AS _rows"), expr("max(_place) AS _last")
    )
    sizes = materialize(sizes, incomplete=expr("count_if(_rows != _last + 1)"))
    if sizes.metrics["incomplete"]:
        raise ValueError(
            "Files cannot be numbered when some of their rows are left out"
        )
    joined = lookup(
        indexed, compute_split_offsets(sizes, split_columns, "_rows"), split_columns
    )
    return joined.select(
        (expr("_before + _place") + (after + 1)).alias(id_column), "*"
    ).drop("_before", "_place")
