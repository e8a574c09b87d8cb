from datetime import date, datetime

import pytest

from crashmart.plans import deliveries, delivery_quality
from crashmart.plans.ingest import raw_table
from tests.builders import report, table, write_inputs
from tests.comparison import collect_sorted_rows, collect_sorted_values


def delivered(crash_day, received_day, **overrides):
    timestamps = {
        "crash_date": datetime(2025, 1, crash_day),
        "received_at": datetime(2025, 1, received_day),
    }
    return report(batch_id=f"day {received_day}", **timestamps, **overrides)


def test_append_keeps_existing_duplicates_and_inserts_new_reports_once(spark, tmp_path):
    target_table = raw_table(spark, str(tmp_path))
    target_table.replace(table(spark, [report(alignment=None)] * 2))
    incoming_df = table(
        spark, (report(alignment=label) for label in (None, "new", "new", "NEW"))
    )
    for _ in range(2):
        deliveries.append_new_reports(target_table, incoming_df)
        assert collect_sorted_values(target_table.read(), "alignment") == [
            None,
            None,
            "NEW",
            "new",
        ]


def test_upsert_applies_only_new_batches_and_assigns_late_reports_to_crash_day(
    spark, tmp_path
):
    history = [
        report(crash_date=datetime(2025, 1, 1)),
        report(crash_date=None, injuries_total=None),
    ]
    incoming = [delivered(2, 2), delivered(1, 3, injuries_total=4, injuries_fatal=1)]
    for days in (1, 2):
        data_dir = write_inputs(
            tmp_path / f"day-{days}",
            raw_accidents=history,
            crash_deliveries=incoming[:days],
        )
        summary = deliveries.upsert_daily_summary(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(summary) == [
        (None, 1, 0, 0, None),
        (date(2025, 1, 1), 2, 4, 1, "day 3"),
        (date(2025, 1, 2), 1, 0, 0, "day 2"),
    ]


def test_drift_distance_is_null_for_empty_history(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, raw_accidents=[], crash_deliveries=[delivered(1, 1)]
    )
    assert set(
        collect_sorted_rows(
            delivery_quality.batch_drift(spark, data_dir).select(
                "new_values", "distance"
            )
        )
    ) == {(1, None)}


def test_nowcast_scales_recent_counts_by_historical_completeness(spark, tmp_path):
    arrivals = {(1, 1): 2, (1, 2): 2, (1, 3): 1, (2, 2): 4, (2, 3): 4, (3, 3): 6}
    reports = [
        delivered(*days, num_units=n, alignment=str(days))
        for days, count in arrivals.items()
        for n in range(count)
    ]
    redelivered = reports[0] | {"received_at": datetime(2025, 1, 3)}
    data_dir = write_inputs(tmp_path, crash_deliveries=[*reports, redelivered])
    nowcast = [
        row[1:]
        for row in collect_sorted_rows(
            delivery_quality.crash_count_nowcast(spark, data_dir)
        )
    ]
    assert nowcast == [
        (5, 1, 5),
        pytest.approx((8, 0.8, 10)),
        pytest.approx((6, 0.4, 15)),
    ]


def test_nowcast_accounts_for_delays_within_and_beyond_feed_history(spark, tmp_path):
    # Of the four reports, one is 20 days late (within the feed's history) and one has a delay longer than that history.
    reports = [
        delivered(10, 10),
        delivered(10, 30, num_units=1),
        delivered(30, 30),
        delivered(1, 29),
    ]
    nowcast = collect_sorted_rows(
        delivery_quality.crash_count_nowcast(
            spark, write_inputs(tmp_path, crash_deliveries=reports)
        )
    )
    assert [row[1:3] for row in nowcast] == [(2, 0.75), (1, 0.375)]


def test_nowcast_beats_reported_counts_in_backtest(spark, sample_dir):
    recent_df = delivery_quality.nowcast_backtest(spark, sample_dir).filter(
        "crash_day >= '2024-05-01'"
    )
    reported, predicted, actual = (
        recent_df.groupBy().sum("reported", "expected", "eventual").first()
    )
    assert abs(predicted - actual) < abs(reported - actual) / 2
