"""Column selection and transformation steps."""

from pyspark.sql import DataFrame, SparkSession

from crashmart.operators import columns
from crashmart.plans.cleaning import normalize_labels
from crashmart.schema import OPTIONAL_COLUMNS, TRAFFIC
from crashmart.sources.csv_files import MISSING_TOKENS
from crashmart.sources.tables import read_input


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the traffic dimension's natural key columns from the raw reports."""
    return columns.project(
        read_input(spark, data_dir, "raw_accidents"), TRAFFIC.key_columns
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the date, the damage label and any optional columns from the typed reports."""
    return read_input(spark, data_dir, "typed_accidents").drop(
        "crash_date", "damage", *OPTIONAL_COLUMNS
    )


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the typed reports, excluding the id."""
    typed_df = read_input(spark, data_dir, "typed_accidents")
    return columns.project(typed_df, columns.numeric_columns(typed_df, exclude=["id"]))


def derive_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the weather column and any optional columns present in the deliveries."""
    return normalize_labels(read_input(spark, data_dir, "crash_deliveries"))


def missing_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value tokens in the deliveries with null."""
    return columns.missing_to_null(
        read_input(spark, data_dir, "crash_deliveries"), MISSING_TOKENS
    )
