"""Exact data profiling of the report tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import NumericType, StringType

from crashmart.operators import association, distributions, profile
from crashmart.operators.columns import columns_of_type, numeric_columns, union_all
from crashmart.operators.frequencies import text_frequencies, value_frequencies
from crashmart.operators.statistics import describe
from crashmart.plans.cleaning import damage_bound_frequencies
from crashmart.schema import COUNT_COLUMNS, NUMERIC_COLUMNS
from crashmart.session import run_concurrently
from crashmart.sources.tables import read_input, store
from crashmart.sources.workspace import new_temp_path


def report_overview(table: DataFrame, name: str) -> DataFrame:
    """Return one row with a table's size, duplicate counts and, if it has crash dates, their range."""
    overview_df = profile.overview(
        table, "crash_date" if "crash_date" in table.columns else None
    )
    labeled_df = overview_df.select(lit(name).alias("table_name"), "*")
    return labeled_df.withColumnsRenamed(
        {"earliest": "first_crash", "latest": "last_crash"}
    )


def publish_profile(table: DataFrame, name: str, folder: str) -> DataFrame:
    """Write a table's ``overview``, ``value_counts``, ``statistics``, ``correlations`` and ``box_stats``.

    Columns are selected by type, and sections with no eligible columns are skipped. ``id`` is excluded
    from correlations and box plots. Also writes and returns ``columns``, which has one row per column.
    """
    value_count_columns = columns_of_type(table, StringType, NumericType)
    measure_columns = numeric_columns(table, exclude=["id"])
    builders = {"overview": partial(report_overview, table, name)}
    if value_count_columns:
        builders["value_counts"] = partial(profile.value_counts, table)
    if measure_columns:
        builders["correlations"] = partial(
            association.correlation_matrix, table, measure_columns
        )
        builders["box_stats"] = partial(
            distributions.box_stats,
            value_frequencies(table, measure_columns),
            measure_columns,
        )
    if numeric_columns(table):
        builders["statistics"] = partial(describe, table)

    def write_section(section: str) -> DataFrame:
        return store(builders[section](), f"{folder}/{section}")

    section_dfs = run_concurrently(
        table.sparkSession, (partial(write_section, section) for section in builders)
    )
    sections = dict(zip(builders, section_dfs, strict=True))
    frequency_dfs = [sections["value_counts"]] if value_count_columns else []
    if other_columns := [
        column for column in table.columns if column not in value_count_columns
    ]:
        frequency_dfs.append(text_frequencies(table, other_columns))
    distinct_counts_df = profile.count_distinct_values(
        union_all(frequency_dfs), table.columns
    )
    profile_df = profile.schema_profile(table).join(
        broadcast(distinct_counts_df), "column_name"
    )
    if "statistics" in sections:
        profile_df = profile_df.join(
            broadcast(sections["statistics"].drop("n", "missing")),
            "column_name",
            "left",
        )
    return store(profile_df, f"{folder}/columns")


def profile_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full profile of the typed table and return the per-column summary."""
    typed_df = read_input(spark, data_dir, "typed_accidents")
    return publish_profile(
        typed_df, "typed_accidents", output or new_temp_path(spark, "profile")
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, date range and duplicate counts of the raw, typed and deliveries tables."""
    table_names = ("raw_accidents", "typed_accidents", "crash_deliveries")
    return union_all(
        report_overview(read_input(spark, data_dir, name), name) for name in table_names
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten typed reports with the lowest ids."""
    return profile.preview(read_input(spark, data_dir, "typed_accidents"), "id")


def describe_continuous(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Compute exact summary statistics for any table's numeric columns, including high-cardinality ones."""
    return describe(read_input(spark, data_dir, table))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and rank of every value in the raw table's string and numeric columns."""
    return profile.value_counts(read_input(spark, data_dir, "raw_accidents"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of the typed table's numeric columns."""
    return association.correlation_matrix(
        read_input(spark, data_dir, "typed_accidents"), NUMERIC_COLUMNS
    )


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations, which are robust to outliers, for the typed table's numeric columns."""
    return association.rank_correlations(
        read_input(spark, data_dir, "typed_accidents"), NUMERIC_COLUMNS
    )


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of the vehicle and injury counts."""
    return association.principal_components(
        read_input(spark, data_dir, "typed_accidents"), COUNT_COLUMNS
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each numeric column of the typed table."""
    frequencies_df = value_frequencies(
        read_input(spark, data_dir, "typed_accidents"), NUMERIC_COLUMNS
    )
    return distributions.box_stats(frequencies_df, NUMERIC_COLUMNS)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers beyond each numeric column's box plot whiskers."""
    frequencies_df = value_frequencies(
        read_input(spark, data_dir, "typed_accidents"), NUMERIC_COLUMNS
    )
    return distributions.box_outliers(frequencies_df)


def damage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of the damage bounds before imputation."""
    return distributions.histogram(
        damage_bound_frequencies(read_input(spark, data_dir, "typed_accidents"))
    )


def damage_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves of the damage bounds before imputation, scaled to overlay their histograms."""
    frequencies_df = damage_bound_frequencies(
        read_input(spark, data_dir, "typed_accidents")
    )
    return distributions.density_curve(frequencies_df)
