"""Ranks and running totals, without sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from crashmart.operators.joins import lookup
from crashmart.operators.sizing import SizedTable, ensure_sized
from crashmart.session import get_rows_per_task
from crashmart.sources.workspace import checkpoint

type Order = Sequence[str | Column]

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
_SLICES_PER_TASK = 4


def add_running_totals(
    table: DataFrame | SizedTable,
    group_by: Sequence[str],
    order_by: Order,
    weight: Column,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight`` within each group, and ``group_total``.

    A table whose measured size fits in one task uses a plain window. A larger table is range-partitioned into
    slices that are summed independently. Only groups that span slices need a correction, at most two rows per slice.
    """
    table = ensure_sized(table)
    spark = table.df.sparkSession
    if table.is_small and table.rows <= get_rows_per_task(spark):
        return _add_window_totals(table.df, group_by, order_by, weight)

    # Range boundaries come from sampling, so checkpoint the slices to keep them consistent across both reads.
    num_slices = _SLICES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_partitioned = table.df.repartitionByRange(num_slices, *group_by, *order_by)
    sliced = checkpoint(range_partitioned.withColumn("_slice", spark_partition_id()))
    slice_key = [*group_by, "_slice"]
    slice_totals = sliced.groupBy(*slice_key).agg(F.sum(weight).alias("_own"))
    corrections = (
        _add_window_totals(slice_totals, group_by, ["_slice"], col("_own"))
        .filter("group_total != _own")
        .selectExpr(
            *slice_key,
            "running_total - _own AS _before",
            "group_total - _own AS _elsewhere",
        )
    )
    return (
        lookup(
            _add_window_totals(sliced, slice_key, order_by, weight),
            corrections,
            slice_key,
            "left",
            nulls_match=True,
        )
        .withColumn("running_total", expr("running_total + coalesce(_before, 0)"))
        .withColumn("group_total", expr("group_total + coalesce(_elsewhere, 0)"))
        .drop("_slice", "_before", "_elsewhere")
    )


def add_row_number(
    table: DataFrame | SizedTable,
    group_by: Sequence[str],
    order_by: Order,
    output_column: str,
) -> DataFrame:
    """Add a one-based row number within each group. The ordering given by ``order_by`` must have no ties."""
    numbered = add_running_totals(table, group_by, order_by, lit(1))
    return numbered.withColumnRenamed("running_total", output_column).drop(
        "group_total"
    )


def _add_window_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Order, weight: Column
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(weight)
    return df.withColumns(
        {
            "running_total": total.over(running_window),
            "group_total": total.over(group_window),
        }
    )
