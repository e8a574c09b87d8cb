"""Analytical reports on the stored star schema: when, where and why crashes happen.

Facts are pre-aggregated by foreign key to avoid skewed joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    grouping_id,
    lag,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from crashmart.functions.text import normalize_upper
from crashmart.operators.columns import sum_or_zero, sum_measures
from crashmart.operators.joins import lookup
from crashmart.operators.series import fill_gaps, add_trailing_window_columns
from crashmart.operators.sizing import materialize
from crashmart.plans.dimensions import join_dimension_attributes, read_prior_dimensions
from crashmart.plans.measures import (
    casualty_aggs,
    injury_count_aggs,
    is_serious_crash,
    with_standardized_labels,
)
from crashmart.schema import CAUSE, CONDITIONS, INJURY, TIME, TRAFFIC, Dimension
from crashmart.sources.tables import read_input

_MONTHS_PER_YEAR = 12
# The z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly crashes and casualties, with the 12-month moving average and year-over-year change in crashes."""
    return compute_monthly_totals(
        read_input(spark, data_dir, "prior_facts"),
        read_prior_dimensions(spark, data_dir, [TIME])[TIME],
    )


def compute_monthly_totals(facts: DataFrame, time_dim_df: DataFrame) -> DataFrame:
    """Compute :func:`monthly_trend` for the given facts and time dimension."""
    monthly_df = (
        facts.groupBy(TIME.id_column)
        .agg(*casualty_aggs())
        .join(time_dim_df, TIME.id_column)
        .filter("crash_year BETWEEN 1 AND 9999 AND crash_month BETWEEN 1 AND 12")
        .groupBy(expr("crash_year * 12 + crash_month - 1 AS month_no"))
        .agg(*sum_measures("crashes", "injuries", "deaths"))
    )

    def build_trend_columns(month_window: WindowSpec) -> dict[str, Column]:
        trailing_year = month_window.rowsBetween(1 - _MONTHS_PER_YEAR, 0)
        prior_year_crashes = lag("crashes", _MONTHS_PER_YEAR).over(month_window)
        return {
            "moving_average": when(
                count("*").over(trailing_year) == _MONTHS_PER_YEAR,
                avg("crashes").over(trailing_year),
            ),
            "yearly_change": try_divide(
                col("crashes") - prior_year_crashes, prior_year_crashes
            ),
        }

    return add_trailing_window_columns(
        fill_gaps(monthly_df, "month_no"),
        "month_no",
        _MONTHS_PER_YEAR,
        build_trend_columns,
    ).selectExpr(
        "month_no DIV 12 AS crash_year",
        "month_no % 12 + 1 AS crash_month",
        "* EXCEPT (month_no)",
    )


def hour_weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crash count, share and injury rate for each of the 168 hours of the week."""
    join_keys = ["crash_day_of_week", "crash_hour"]
    week_grid_df = (
        spark.range(7 * 24).selectExpr("id DIV 24 + 1", "id % 24").toDF(*join_keys)
    )
    hourly_counts = materialize(
        _aggregate_by_member(spark, data_dir, TIME, *injury_count_aggs())
        .filter("crash_day_of_week BETWEEN 1 AND 7 AND crash_hour BETWEEN 0 AND 23")
        .groupBy(*join_keys)
        .agg(*sum_measures("crashes", "injury_crashes")),
        crashes=sum_or_zero("crashes"),
    )
    return (
        lookup(week_grid_df, hourly_counts, join_keys, "left")
        .fillna(0)
        .withColumn(
            "share", try_divide("crashes", lit(hourly_counts.metrics["crashes"]))
        )
        .withColumn("injury_rate", try_divide("injury_crashes", "crashes"))
    )


def conditions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes and casualties by lighting, surface and weather, with all subtotals.

    ``rolled_up`` is the grouping id, which distinguishes a subtotal from a null label. It is a bitmask of the
    rolled-up columns: 4 for lighting, 2 for surface and 1 for weather.
    """
    measures = ("crashes", "injuries", "deaths")
    return (
        _aggregate_by_member(spark, data_dir, CONDITIONS, *casualty_aggs())
        .cube(*CONDITIONS.key_columns)
        .agg(grouping_id().cast("bigint").alias("rolled_up"), *sum_measures(*measures))
        .select("rolled_up", *CONDITIONS.key_columns, *measures)
        .withColumn("injuries_per_crash", col("injuries") / col("crashes"))
    )


def severity_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes by cause and most severe injury, with both labels trimmed and upper-cased.

    ``share`` is the severity's fraction of the cause's crashes, and ``lift`` divides that by its fraction of all
    crashes. Facts with no match in either dimension are excluded; null labels form their own group.
    """
    dimensions = read_prior_dimensions(spark, data_dir, [CAUSE, INJURY])
    counts_df = (
        read_input(spark, data_dir, "prior_facts")
        .groupBy(CAUSE.id_column, INJURY.id_column)
        .count()
    )
    cause = normalize_upper("prim_contributory_cause")
    severity = normalize_upper("most_severe_injury")
    joint_counts = materialize(
        join_dimension_attributes(counts_df, dimensions)
        .filter("unresolved_keys = 0")
        .groupBy(cause.alias("cause"), severity.alias("severity"))
        .agg(F.sum("count").alias("crashes")),
        crashes=sum_or_zero("crashes"),
    )
    joined_df = joint_counts.df
    for column in ("cause", "severity"):
        marginal_df = joint_counts.df.groupBy(column).agg(
            F.sum("crashes").alias(f"of_{column}")
        )
        joined_df = lookup(
            joined_df, joint_counts.reduced_to(marginal_df), [column], nulls_match=True
        )
    return (
        joined_df.withColumn("share", col("crashes") / col("of_cause"))
        .withColumn(
            "lift", col("share") * joint_counts.metrics["crashes"] / col("of_severity")
        )
        .drop("of_cause", "of_severity")
    )


def road_layout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fatal or incapacitating crash rate by junction, control and road type, with a 95% Wilson interval.

    Sort by ``rate_low``, the lower confidence bound, to find high-risk layouts without overranking
    those with small samples. Crashes with an unknown outcome are excluded.
    """
    is_serious = is_serious_crash()
    count_aggs = (
        count(is_serious).alias("crashes"),
        count_if(is_serious).alias("serious_crashes"),
    )
    crashes = col("crashes")
    rate = col("serious_rate")
    centre = rate + _Z_95**2 / (2 * crashes)
    margin = _Z_95 * sqrt((rate * (1 - rate) + _Z_95**2 / (4 * crashes)) / crashes)
    scale = 1 + _Z_95**2 / crashes
    return (
        with_standardized_labels(
            _aggregate_by_member(spark, data_dir, TRAFFIC, *count_aggs),
            TRAFFIC.key_columns,
        )
        .filter(crashes > 0)
        .groupBy(*TRAFFIC.key_columns)
        .agg(*sum_measures("crashes", "serious_crashes"))
        .withColumn("serious_rate", col("serious_crashes") / crashes)
        .withColumn("rate_low", greatest((centre - margin) / scale, lit(0)))
        .withColumn("rate_high", least((centre + margin) / scale, lit(1)))
    )


def _aggregate_by_member(
    spark: SparkSession, data_dir: str, dimension: Dimension, *measures: Column
) -> DataFrame:
    totals_df = (
        read_input(spark, data_dir, "prior_facts")
        .groupBy(dimension.id_column)
        .agg(*measures)
    )
    return totals_df.join(
        read_prior_dimensions(spark, data_dir, [dimension])[dimension],
        dimension.id_column,
    )
