from datetime import date, datetime
from fractions import Fraction

import pandas as pd
import pytest

from crashmart.models.forecast import daily_forecast, forecast_causes
from crashmart.sources.tables import read_input
from tests.builders import report, table
from tests.comparison import collect_sorted_rows, collect_sorted_values


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, raw):
    result = daily_forecast(spark, sample_dir).toPandas()
    shares = raw[raw.crash_date < "2024-12-01"].prim_contributory_cause.value_counts(
        normalize=True
    )
    assert result.cause.value_counts().to_dict() == dict.fromkeys(
        shares.index[shares >= 0.01], 31
    )

    counts = (
        raw.groupby(["prim_contributory_cause", raw.crash_date.dt.date])
        .size()
        .to_dict()
    )
    last_week = {
        day.weekday(): day.date() for day in pd.date_range(end="2024-11-30", periods=7)
    }
    assert result.actual.tolist() == [
        counts.get((row.cause, row.crash_day), 0) for row in result.itertuples()
    ]
    baseline = [
        counts.get((row.cause, last_week[row.crash_day.weekday()]), 0)
        for row in result.itertuples()
    ]
    assert ((result.forecast - result.actual) ** 2).sum() <= 0.85 * (
        (baseline - result.actual) ** 2
    ).sum()


@pytest.mark.parametrize("year", [1, 1024, 1900])
def test_forecast_ignores_extreme_date_outlier(spark, sample_dir, year):
    reports = read_input(spark, sample_dir, "raw_accidents")
    before = daily_forecast(spark, sample_dir)
    outlier_df = table(
        spark,
        [
            report(
                crash_date=datetime(year, 6, 1),
                prim_contributory_cause=before.first().cause,
            )
        ],
    )
    after = forecast_causes(
        reports.union(outlier_df), date(2024, 12, 1), 31, Fraction(1, 100)
    )
    assert collect_sorted_values(after, "forecast") == pytest.approx(
        collect_sorted_values(before, "forecast"), rel=1e-3
    )


def test_forecast_is_robust_to_date_outlier_and_duplicate_spike(spark):
    history = [
        report(crash_date=day)
        for day in pd.date_range("2022-12-01", "2024-11-30")
        for _ in range(3)
    ]
    duplicates = [report(crash_date=datetime(2023, 12, 24))] * 1000
    reports = table(
        spark, [*history, *duplicates, report(crash_date=datetime(1970, 1, 1))]
    )
    forecast = forecast_causes(reports, date(2024, 12, 1), 7, Fraction(1, 100))
    assert collect_sorted_values(forecast, "forecast") == pytest.approx(
        [3] * 7, rel=0.1
    )


def test_forecast_extrapolates_constant_history_without_data_leakage(spark):
    history = [
        report(crash_date=datetime(2024, 11, day))
        for day in range(1, 29)
        for _ in range(3)
    ]
    future_and_undated = [
        *[report(crash_date=datetime(2024, 11, 30))] * 50,
        report(crash_date=None),
        {},
    ]
    forecast = forecast_causes(
        table(spark, history + future_and_undated),
        date(2024, 11, 29),
        3,
        Fraction(1, 100),
    )
    assert [row[2:] for row in collect_sorted_rows(forecast)] == [
        (actual, pytest.approx(3)) for actual in (0, 50, 0)
    ]
