"""Forecasts of daily crash counts per cause.

Spark aggregates reports by cause and day. The daily total across common causes is modeled with trend, weekday and
month effects, then allocated to causes by their recent, seasonally adjusted shares. Older days and days far above the
fitted value are downweighted, so that outlier dates and bursts of duplicates do not distort the fit.
"""

from datetime import date, timedelta
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    lit,
    posexplode,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from crashmart.functions.text import normalize_upper
from crashmart.operators.columns import create_small_dataframe, sum_or_zero
from crashmart.operators.joins import lookup
from crashmart.operators.sizing import materialize
from crashmart.operators.vocabulary import least_count
from crashmart.sources.tables import read_input
from crashmart.sources.workspace import checkpoint

_DAYS_PER_YEAR = 365.25
_HALF_LIFE_YEARS = 2
# Recording is assumed to start at this weighted quantile of days with reports. Only later gaps are zero-filled.
_OUTLIER_FRACTION = 0.002
# Overdispersion of daily counts, and the standardized residual above which a day is downweighted.
_RELATIVE_SPREAD, _USUAL_DEVIATIONS = 0.2, 4
# Log-scale prior standard deviations of the intercept, the annual trend, and each weekday and month effect.
_PRIOR_SCALES = np.array([np.inf, 0.1, *[0.25] * (7 + 12)])
# Pseudocount of crashes that shrinks a cause's monthly share towards its overall share.
_SEASON_EVIDENCE = 100
_NEWTON_STEPS = 25


def forecast_causes(
    reports: DataFrame, first_day: date, days: int, min_share: Fraction
) -> DataFrame:
    """Return ``actual`` and ``forecast`` counts for ``days`` days from ``first_day``, fitted on earlier reports.

    Includes causes with at least ``min_share`` of past crashes. Collects one total per observed day to the driver.
    """
    spark = reports.sparkSession
    daily = _daily_counts(reports, first_day, min_share)
    totals = (
        daily.filter(col("crash_day") < first_day)
        .groupBy("crash_day")
        .sum("actual")
        .toArrow()
    )
    if not totals.num_rows:
        return create_small_dataframe(
            spark, [], "cause STRING, crash_day DATE, actual BIGINT, forecast DOUBLE"
        )
    past_days, counts = (
        column.to_numpy() for column in totals.sort_by("crash_day").columns
    )
    coefficients, weights = _fit_daily_totals(
        past_days, counts, np.datetime64(first_day)
    )
    future_days = [first_day + timedelta(days=day) for day in range(days)]
    expected = np.exp(
        _build_design_matrix(
            np.array(future_days, "datetime64[D]"), np.datetime64(first_day)
        )
        @ coefficients
    )

    day_weights = create_small_dataframe(
        spark,
        zip(past_days.tolist(), weights, strict=True),
        "crash_day DATE, weight DOUBLE",
    )
    calendar = arrays_zip(
        lit(future_days).alias("crash_day"), lit(expected.tolist()).alias("expected")
    )
    return (
        _monthly_shares(lookup(daily, day_weights, ["crash_day"]))
        .select("*", inline(calendar))
        .filter(col("month") == F.month("crash_day"))
        .join(
            daily.filter(col("crash_day") >= first_day), ["cause", "crash_day"], "left"
        )
        .selectExpr(
            "cause",
            "crash_day",
            "coalesce(actual, 0) AS actual",
            "share * expected AS forecast",
        )
    )


def daily_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 1),
    days: int = 31,
) -> DataFrame:
    """Return daily forecasts and actuals (one month by default) for causes with at least 1% of past crashes."""
    return forecast_causes(
        read_input(spark, data_dir, "raw_accidents"), first_day, days, Fraction(1, 100)
    )


def _daily_counts(
    reports: DataFrame, first_day: date, min_share: Fraction
) -> DataFrame:
    """Return the ``actual`` count per common cause and day, omitting days without crashes."""
    cause = normalize_upper("prim_contributory_cause")
    crash_day = to_date("crash_date")
    history_count = sum_or_zero(when(col("crash_day") < first_day, col("actual")))
    daily = materialize(
        reports.filter("crash_date IS NOT NULL AND prim_contributory_cause IS NOT NULL")
        .groupBy(cause.alias("cause"), crash_day.alias("crash_day"))
        .agg(count("*").alias("actual")),
        history=history_count,
    )
    cause_counts = daily.df.groupBy("cause").agg(history_count.alias("crashes"))
    common_causes = cause_counts.filter(
        col("crashes") >= least_count(daily.metrics["history"], min_share)
    )
    return checkpoint(lookup(daily.df, common_causes, ["cause"], "semi"))


def _fit_daily_totals(
    past_days: np.ndarray, counts: np.ndarray, first_day: np.datetime64
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a log-linear model to the counts on the sorted ``past_days``; return its coefficients and day weights.

    Priors shrink trend and seasonality towards zero, so they take effect gradually as the history grows.
    """
    cumulative_weights = np.cumsum(_recency_weights(past_days, past_days[-1]))
    recording_start = past_days[
        np.searchsorted(cumulative_weights, _OUTLIER_FRACTION * cumulative_weights[-1])
    ]
    calendar = np.union1d(past_days, np.arange(recording_start, first_day))
    day_indices = np.searchsorted(calendar, past_days)
    observed = np.bincount(day_indices, counts, len(calendar))
    design = _build_design_matrix(calendar, first_day)
    recency = _recency_weights(calendar, first_day)

    precisions = _PRIOR_SCALES**-2
    coefficients = np.zeros(len(precisions))
    coefficients[0] = np.log(np.median(counts))
    for _ in range(_NEWTON_STEPS):
        mean = np.exp(design @ coefficients)
        dispersion = 1 + _RELATIVE_SPREAD**2 * mean
        residuals = (observed - mean) / np.sqrt(1 + mean * dispersion)
        weights = recency / np.maximum(1, residuals / _USUAL_DEVIATIONS) ** 2
        gradient = (
            design.T @ (weights * (observed - mean) / dispersion)
            - precisions * coefficients
        )
        information_matrix = design.T * (
            weights * mean / dispersion
        ) @ design + np.diag(precisions)
        step = np.linalg.solve(information_matrix, gradient)
        coefficients += step / max(1, np.abs(step).max())
    return coefficients, weights[day_indices]


def _recency_weights(days: np.ndarray, reference_day: np.datetime64) -> np.ndarray:
    return 0.5 ** (
        (reference_day - days).astype(float) / _DAYS_PER_YEAR / _HALF_LIFE_YEARS
    )


def _build_design_matrix(days: np.ndarray, first_day: np.datetime64) -> np.ndarray:
    """Build one row per day: intercept, trend (damped over decades), and one-hot weekday and month."""
    decades = (days - first_day).astype(float) / _DAYS_PER_YEAR / 10
    weekday = days.astype(int) % 7
    month = days.astype("datetime64[M]").astype(int) % 12
    return np.column_stack(
        [
            np.ones(len(days)),
            10 * np.arctan(decades),
            np.eye(7)[weekday],
            np.eye(12)[month],
        ]
    )


def _monthly_shares(weighted_df: DataFrame) -> DataFrame:
    """Compute each cause's ``share`` of weighted crashes per ``month``. The window input is only 12 rows per cause."""
    crashes = col("actual") * col("weight")
    monthly_sums = (
        sum_or_zero(when(F.month("crash_day") == month, crashes))
        for month in range(1, 13)
    )
    causes = weighted_df.groupBy("cause").agg(
        F.sum(crashes).alias("in_all"), array(*monthly_sums).alias("by_month")
    )
    months = causes.select(
        "cause", "in_all", posexplode("by_month").alias("place", "in_month")
    )
    month_window = Window.partitionBy("place")
    prior = zeroifnull(try_divide("in_all", F.sum("in_all").over(month_window)))
    share = (col("in_month") + _SEASON_EVIDENCE * prior) / (
        F.sum("in_month").over(month_window) + _SEASON_EVIDENCE
    )
    return months.select(
        "cause", (col("place") + 1).alias("month"), share.alias("share")
    )
