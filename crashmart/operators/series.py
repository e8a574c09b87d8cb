"""Operators for time series indexed by an integer step, such as a day or month number."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, zeroifnull

from crashmart.operators.joins import lookup
from crashmart.operators.sizing import materialize

_STEPS_PER_BLOCK = 1024


def fill_gaps(counts: DataFrame, step_column: str) -> DataFrame:
    """Return one row for every step from the first to the last, filling missing steps with zeros."""
    observed = materialize(
        counts,
        start=zeroifnull(F.min(step_column)),
        end=zeroifnull(F.max(step_column) + 1),
    )
    all_steps = counts.sparkSession.range(**observed.metrics).toDF(step_column)
    return lookup(all_steps, observed, [step_column], "left").fillna(0)


def add_trailing_window_columns(
    series: DataFrame,
    step_column: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that use at most ``lookback`` preceding rows. The series must have no gaps.

    ``build_columns`` receives a window ordered by step. The series is partitioned into overlapping blocks,
    each including a copy of the rows it needs from the previous block.
    """
    block_size = max(_STEPS_PER_BLOCK, lookback)
    current_block, last_block = (
        floor((col(step_column) + offset) / block_size) for offset in (0, lookback)
    )
    return (
        series.withColumn("_block", explode(sequence(current_block, last_block)))
        .withColumns(
            dict(build_columns(Window.partitionBy("_block").orderBy(step_column)))
        )
        .filter(col("_block") == current_block)
        .drop("_block")
    )
