"""Fuzzy matching of near-duplicates that exact deduplication misses: reports filed twice and misspelled causes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from crashmart.functions.dates import MICROS_PER_MINUTE, epoch_micros
from crashmart.functions.text import normalize_upper
from crashmart.operators.components import connected_components
from crashmart.operators.impute import group_modes
from crashmart.operators.joins import lookup, split_by_match
from crashmart.operators.similarity import (
    link_near_duplicate_rows,
    link_texts_one_edit_apart,
)
from crashmart.operators.sizing import materialize
from crashmart.plans.measures import with_standardized_labels
from crashmart.schema import (
    CALENDAR_COLUMNS,
    CATEGORY_COLUMNS,
    COUNT_COLUMNS,
    TEXT_COLUMNS,
)
from crashmart.sources.tables import read_input, store
from crashmart.sources.workspace import checkpoint, new_temp_path

# Calendar columns are excluded because they can differ between reports only a few minutes apart.
_COMPARED = (*TEXT_COLUMNS, *COUNT_COLUMNS)


def group_repeated_reports(reports: DataFrame, minutes: int = 10) -> DataFrame:
    """Return the id of each near-duplicate report with its group's lowest id and size.

    Reports are linked if they are at most ``minutes`` apart and differ in at most one text or count
    column. Groups are the connected components of these links.
    """
    timestamped_df = reports.withColumn("micros", epoch_micros("crash_date"))
    components = connected_components(
        link_near_duplicate_rows(
            timestamped_df, "id", "micros", minutes * MICROS_PER_MINUTE, _COMPARED
        )
    )
    groups_df = components.df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    # Each group has at least two members, so there are at most half as many groups as members.
    members_df = lookup(components.df, components.reduced_to(groups_df), ["component"])
    return members_df.selectExpr("node AS id", "group_id", "group_size")


def group_spellings(reports: DataFrame, column: str) -> DataFrame:
    """Map each trimmed, upper-cased spelling in a column to its group's canonical spelling, ``standard``.

    Groups are the connected components of spellings at edit distance 1. The canonical spelling is the
    most frequent in the group, with ties broken by the lowest value.
    """
    spellings = checkpoint(
        reports.dropna(subset=[column])
        .groupBy(normalize_upper(column).alias("spelling"))
        .agg(count("*").alias("frequency"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = connected_components(
        link_texts_one_edit_apart(spellings, "node", "spelling")
    )
    joined_df = lookup(spellings, components, ["node"], "left", has_hot_keys=False)
    members_df = joined_df.withColumn("component", coalesce("component", "node"))
    groups_df = members_df.groupBy("component").agg(
        expr("min(struct(-frequency, spelling)).spelling AS standard"),
        expr("count(*) AS group_spellings"),
        expr("sum(frequency) AS group_frequency"),
    )
    return lookup(members_df, groups_df, ["component"]).drop("node", "component")


def repeated_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of near-duplicate reports in the typed table."""
    return group_repeated_reports(read_input(spark, data_dir, "typed_accidents"))


def merge_repeated_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed table deduplicated to one row per crash, with the number of merged ``reports``.

    Each group of near-duplicates keeps its lowest id and the time of its earliest report. Every other column
    takes the group's mode (the lowest value on ties), so nulls in one report are filled from the others.
    """
    output = output or new_temp_path(spark, "crashes")
    typed_df = read_input(spark, data_dir, "typed_accidents")
    groups = materialize(group_repeated_reports(typed_df))
    duplicates_df, unique_df = split_by_match(typed_df, groups, ["id"])
    earliest = F.min(struct("crash_date", "id", *CALENDAR_COLUMNS)).dropFields("id")
    merged_df = (
        duplicates_df.groupBy("group_id")
        .agg(count("*").alias("reports"), earliest.alias("earliest"))
        .join(group_modes(duplicates_df, ["group_id"], _COMPARED), "group_id", "left")
        .selectExpr("group_id AS id", "earliest.*", *_COMPARED, "reports")
    )
    return store(
        unique_df.withColumn("reports", lit(1)).unionByName(merged_df),
        f"{output}/crashes",
    )


def cause_spelling_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a mapping from each cause spelling to its canonical form, so typos do not split dimension members."""
    output = output or new_temp_path(spark, "spellings")
    mapping_df = group_spellings(
        read_input(spark, data_dir, "raw_accidents"), "prim_contributory_cause"
    )
    return store(mapping_df, f"{output}/cause_spellings")


def standardize_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw reports with trimmed, upper-cased labels and canonical cause spellings.

    Loading this table instead of the raw one keeps typos and spelling variants out of the dimensions.
    """
    output = output or new_temp_path(spark, "spellings")
    cause_column = "prim_contributory_cause"
    mapping_df = cause_spelling_groups(spark, data_dir, output).select(
        col("spelling").alias(cause_column), "standard"
    )
    normalized_df = with_standardized_labels(
        read_input(spark, data_dir, "raw_accidents"), CATEGORY_COLUMNS
    )
    standardized_df = (
        lookup(normalized_df, mapping_df, [cause_column], "left")
        .withColumn(cause_column, col("standard"))
        .drop("standard")
    )
    return store(standardized_df, f"{output}/standard_reports")
