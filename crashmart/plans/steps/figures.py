"""Individual data profiling metrics."""

from pyspark.sql import DataFrame, SparkSession

from crashmart.operators import distributions, duplicates, impute, profile, statistics
from crashmart.operators.frequencies import text_frequencies, value_frequencies
from crashmart.schema import CIRCUMSTANCE_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from crashmart.sources.tables import read_input

_COUNTED_COLUMNS = (*TEXT_COLUMNS, *NUMERIC_COLUMNS)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reports."""
    return cell_count(spark, data_dir).select("row_count")


def cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw table's rows, columns and cells."""
    return profile.table_size(_read_raw(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate typed reports, comparing all columns except the id."""
    return duplicates.count_duplicates(
        read_input(spark, data_dir, "typed_accidents"), exclude=["id"]
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw column."""
    return profile.null_counts(_read_raw(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type and non-null count of each raw column."""
    return profile.schema_profile(_read_raw(spark, data_dir))


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest ``crash_date`` in the raw table."""
    return profile.time_range(_read_raw(spark, data_dir), "crash_date")


def preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` typed reports by ascending id."""
    return profile.preview(read_input(spark, data_dir, "typed_accidents"), "id", rows)


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric raw column."""
    return statistics.describe(_read_raw(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each text and numeric raw column."""
    return profile.count_distinct_values(
        text_frequencies(_read_raw(spark, data_dir), _COUNTED_COLUMNS), _COUNTED_COLUMNS
    )


def frequency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each raw circumstance column by descending frequency."""
    return profile.rank_values(
        value_frequencies(_read_raw(spark, data_dir), CIRCUMSTANCE_COLUMNS)
    )


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of each text and numeric raw column."""
    return impute.column_modes(_read_raw(spark, data_dir), _COUNTED_COLUMNS)


def column_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each numeric raw column."""
    return impute.column_medians(_read_raw(spark, data_dir), NUMERIC_COLUMNS)


def histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute histograms of the numeric raw columns."""
    return distributions.histogram(
        value_frequencies(_read_raw(spark, data_dir), NUMERIC_COLUMNS), bins
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves of the numeric raw columns, scaled to overlay their histograms."""
    return distributions.density_curve(
        value_frequencies(_read_raw(spark, data_dir), NUMERIC_COLUMNS)
    )


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_accidents")
