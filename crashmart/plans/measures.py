"""Measure definitions shared by several reports and models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from crashmart.functions.text import normalize_upper
from crashmart.operators.columns import rewrite, sum_or_zero
from crashmart.schema import CIRCUMSTANCE_COLUMNS


def is_injury_crash() -> Column:
    """Return whether a crash injured anyone, or null if ``injuries_total`` is null."""
    return col("injuries_total") > 0


def is_serious_crash() -> Column:
    """Return whether a crash caused a fatal or incapacitating injury.

    The result is null if neither count is positive and at least one is null.
    """
    return (col("injuries_fatal") > 0) | (col("injuries_incapacitating") > 0)


def casualty_aggs(count_alias: str = "crashes") -> list[Column]:
    """Return aggregates for the row count, ``injuries`` and ``deaths``. Nulls count as 0."""
    return [
        count("*").alias(count_alias),
        sum_or_zero("injuries_total").alias("injuries"),
        sum_or_zero("injuries_fatal").alias("deaths"),
    ]


def injury_count_aggs() -> list[Column]:
    """Return aggregates that count all ``crashes`` and the ``injury_crashes`` among them."""
    return [
        count("*").alias("crashes"),
        count_if(is_injury_crash()).alias("injury_crashes"),
    ]


def with_standardized_labels(
    df: DataFrame, columns: Sequence[str] = CIRCUMSTANCE_COLUMNS
) -> DataFrame:
    """Trim and upper-case labels so that case and surrounding whitespace do not split groups."""
    return rewrite(df, columns, normalize_upper)
