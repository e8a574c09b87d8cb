"""Steps for deduplication, id assignment and surrogate key lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crashmart.operators.duplicates import distinct_rows
from crashmart.operators.numbering import assign_ids_in_storage_order
from crashmart.plans import dimensions
from crashmart.schema import CAUSE, CONDITIONS, INJURY, TIME, TRAFFIC, Dimension
from crashmart.sources.tables import read_input


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw reports."""
    return distinct_rows(read_input(spark, data_dir, "raw_accidents"))


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct natural keys of the traffic dimension found in the raw table."""
    return distinct_rows(
        read_input(spark, data_dir, "raw_accidents"), TRAFFIC.key_columns
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw causes missing from the prior dimension, with surrogate keys above its highest id."""
    raw_df = read_input(spark, data_dir, "raw_accidents")
    resolution = dimensions.resolve_members(
        raw_df, dimensions.read_prior_dimensions(spark, data_dir, [CAUSE])
    )
    return resolution.used[CAUSE].df.filter(
        col(CAUSE.id_column) > resolution.highest_id[CAUSE]
    )


def row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the raw rows in storage order, starting at 1."""
    return assign_ids_in_storage_order(read_input(spark, data_dir, "raw_accidents"))


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing cause and injury keys for typed reports that match both dimensions."""
    return _lookup_keys(spark, data_dir, CAUSE, INJURY)


def composite_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing traffic, conditions and time keys for typed reports that match all three dimensions."""
    return _lookup_keys(spark, data_dir, TRAFFIC, CONDITIONS, TIME)


def _lookup_keys(spark: SparkSession, data_dir: str, *dims: Dimension) -> DataFrame:
    reports = dimensions.with_natural_keys(
        read_input(spark, data_dir, "typed_accidents")
    )
    members = dimensions.distinct_members(
        dimensions.read_prior_dimensions(spark, data_dir, dims)
    )
    return dimensions.join_surrogate_keys(reports, members).select(
        "id", *(dimension.id_column for dimension in dims)
    )
