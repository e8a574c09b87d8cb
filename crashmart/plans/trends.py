"""Daily and yearly trend analysis of the deduplicated raw reports."""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    dayofweek,
    desc,
    expr,
    flatten,
    from_json,
    lit,
    map_from_entries,
    sort_array,
    stddev_samp,
    struct,
    to_date,
    transform,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from crashmart.functions.dates import year_of
from crashmart.functions.text import normalize_upper
from crashmart.operators.columns import melt, sum_measures
from crashmart.operators.duplicates import count_occurrences, distinct_rows
from crashmart.operators.frequencies import mode
from crashmart.operators.ordering import add_row_number
from crashmart.operators.series import fill_gaps, add_trailing_window_columns
from crashmart.operators.sizing import materialize
from crashmart.plans.measures import casualty_aggs
from crashmart.schema import CIRCUMSTANCE_COLUMNS
from crashmart.sources.tables import read_input
from crashmart.sources.workspace import checkpoint

# A day is a spike if its z-score against the trailing baseline exceeds this threshold.
SPIKE_SCORE_THRESHOLD = 3
BASELINE_DAYS = 28


def top_causes_by_year(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each year's most frequent causes, with their share of crashes and previous-year rank."""
    cause = normalize_upper("prim_contributory_cause")
    causes = materialize(
        _read_dated_crashes(spark, data_dir)
        .filter("prim_contributory_cause IS NOT NULL")
        .groupBy(year_of("crash_date").alias("crash_year"), cause.alias("cause"))
        .agg(*casualty_aggs())
    )
    ranks = add_row_number(
        causes, ["crash_year"], [desc("crashes"), "cause"], "cause_rank"
    )
    yearly_totals = causes.df.groupBy("crash_year").agg(
        F.sum("crashes").alias("year_crashes")
    )
    previous_ranks = ranks.selectExpr(
        "crash_year + 1 AS crash_year", "cause", "cause_rank AS previous_rank"
    )
    return (
        ranks.filter(col("cause_rank") <= top)
        .join(yearly_totals, "crash_year")
        .join(previous_ranks, ["crash_year", "cause"], "left")
        .withColumn("share", col("crashes") / col("year_crashes"))
        .select(
            "crash_year",
            "cause",
            "cause_rank",
            "crashes",
            "injuries",
            "share",
            "previous_rank",
        )
    )


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes per day and flag spikes by z-score against a trailing four-week baseline."""
    crashes = _read_dated_crashes(spark, data_dir).withColumn(
        "day_no", unix_date(to_date("crash_date"))
    )
    daily_counts = count_occurrences(crashes, ["day_no"], "crashes")

    def compute_baseline(day_window: WindowSpec) -> dict[str, Column]:
        baseline_window = day_window.rowsBetween(-BASELINE_DAYS, -1)
        is_complete = count("*").over(baseline_window) == BASELINE_DAYS
        return {
            "baseline": when(is_complete, avg("crashes").over(baseline_window)),
            "spread": when(is_complete, stddev_samp("crashes").over(baseline_window)),
        }

    return (
        add_trailing_window_columns(
            fill_gaps(daily_counts, "day_no"), "day_no", BASELINE_DAYS, compute_baseline
        )
        .select(
            date_from_unix_date("day_no").alias("crash_day"),
            "crashes",
            "baseline",
            "spread",
        )
        .withColumn("z_score", expr("try_divide(crashes - baseline, spread)"))
        .withColumn(
            "is_spike", coalesce(col("z_score") > SPIKE_SCORE_THRESHOLD, lit(False))
        )
    )


def weather_day_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of observed to expected crashes for each daily weather condition.

    A day's ``weather`` is the mode across its reports. Its ``expected`` count is the mean over days with crashes
    on the same weekday in the same month, which controls for trend, seasonality and day-of-week effects.
    """
    day = to_date("crash_date").alias("crash_day")
    month_weekday_window = Window.partitionBy(
        trunc("crash_day", "month"), dayofweek("crash_day")
    )
    return (
        _read_dated_crashes(spark, data_dir)
        .groupBy(day, normalize_upper("weather_condition").alias("value"))
        .agg(count("*").alias("frequency"))
        .groupBy("crash_day")
        .agg(mode().alias("weather"), F.sum("frequency").alias("crashes"))
        .withColumn("expected", avg("crashes").over(month_weekday_window))
        .groupBy("weather")
        .agg(count("*").alias("days"), *sum_measures("crashes", "expected"))
        .withColumn("ratio", col("crashes") / col("expected"))
    )


def circumstance_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trend in each circumstance's share of crashes, controlling for seasonality and overall growth.

    Uses the seasonal Kendall test with Sen's slope estimator: a label's share in each month with crashes is
    compared with its share in the same month of every other year. ``rising`` and ``falling`` count the ``pairs``
    with positive and negative slopes, and ``share_per_year`` is the median slope. Each label, however rare, is
    aggregated into a single row with a map of its monthly counts.
    """
    month = expr("year(crash_date) * 12 + month(crash_date) - 1")
    melted = melt(
        _read_dated_crashes(spark, data_dir).withColumn("month", month),
        CIRCUMSTANCE_COLUMNS,
        keep=["month"],
    )
    counts = checkpoint(
        count_occurrences(melted, melted.columns, "crashes")
        .groupBy("column_name", normalize_upper("value").alias("label"), "month")
        .agg(*sum_measures("crashes"))
    )
    totals = (
        counts.filter(col("column_name") == CIRCUMSTANCE_COLUMNS[0])
        .groupBy("month")
        .sum("crashes")
        .collect()
    )
    seasons = [
        [{"month": m, "total": n} for m, n in sorted(totals) if m % 12 == season]
        for season in range(12)
    ]
    seasons_array = from_json(
        lit(json.dumps(seasons)), "ARRAY<ARRAY<STRUCT<month: INT, total: BIGINT>>>"
    )

    def get_share(period: Column) -> Column:
        return zeroifnull(col("by_month")[period.month]) / period.total

    def compute_pairwise_slopes(season: Column) -> Column:
        def compute_slopes_to(curr: Column, index: Column) -> Column:
            prior = F.slice(season, 1, index)
            return transform(
                prior,
                lambda x: (get_share(curr) - get_share(x))
                / ((curr.month - x.month) / 12),
            )

        return flatten(transform(season, compute_slopes_to))

    monthly_counts = map_from_entries(collect_list(struct("month", "crashes"))).alias(
        "by_month"
    )
    return (
        counts.groupBy("column_name", "label")
        .agg(*sum_measures("crashes"), monthly_counts)
        .withColumn(
            "slopes",
            sort_array(flatten(transform(seasons_array, compute_pairwise_slopes))),
        )
        .selectExpr(
            "* EXCEPT (by_month, slopes)",
            "bigint(size(slopes)) AS pairs",
            "bigint(size(filter(slopes, slope -> slope > 0))) AS rising",
            "bigint(size(filter(slopes, slope -> slope < 0))) AS falling",
            "(get(slopes, int((size(slopes) - 1) / 2)) + get(slopes, int(size(slopes) / 2))) / 2 AS share_per_year",
        )
    )


def _read_dated_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(
        read_input(spark, data_dir, "raw_accidents").filter("crash_date IS NOT NULL")
    )
