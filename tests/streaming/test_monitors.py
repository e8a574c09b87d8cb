from datetime import datetime, timedelta

import pytest

from crashmart.sources.summary_table import SummaryTable
from crashmart.sources.tables import Table
from crashmart.streaming.monitors import HourlyCounts, NewLabelMonitor, RunningProfile
from tests.builders import DST_GAP_TIME, report, table
from tests.comparison import collect_sorted_rows


def make_delayed_report(lag, **overrides):
    return report(crash_date=DST_GAP_TIME, received_at=DST_GAP_TIME + lag) | overrides


def test_on_time_reports_are_counted_once_regardless_of_arrival_order(
    feed, deliver_with_crash
):
    job = HourlyCounts(feed)
    max_lag = timedelta(hours=48)
    epsilon = timedelta(microseconds=1)
    first_batch = [
        make_delayed_report(max_lag, injuries_total=2, injuries_fatal=1),
        make_delayed_report(max_lag + epsilon),
    ]
    second_batch = [
        make_delayed_report(
            timedelta(0), most_severe_injury=" unhurt", injuries_total=None
        ),
        make_delayed_report(epsilon, most_severe_injury=None),
        make_delayed_report(-epsilon),
        make_delayed_report(epsilon, crash_date=None),
    ]
    deliver_with_crash(job, first_batch, second_batch, (SummaryTable, "apply"))
    hour = DST_GAP_TIME.replace(minute=0)
    assert collect_sorted_rows(job.counts.read().drop("crash_day")) == [
        (hour, None, 1, 0, 0),
        (hour, "UNHURT", 2, 2, 1),
    ]
    assert job.untimely.read().count() == 3


def test_running_profile_matches_full_dataset_statistics(feed, deliver_with_crash):
    job = RunningProfile(feed)
    first_batch, second_batch = (
        [report(num_units=n, crash_month=None) for n in units]
        for units in ([1, None], [1, 7])
    )
    deliver_with_crash(job, first_batch, second_batch, (Table, "replace"))
    profile = {row[0]: row[1:] for row in collect_sorted_rows(job.profile.read())}
    assert len(profile) == 10
    assert profile["num_units"] == pytest.approx((3, 1, 3, 12**0.5, 1, 7))
    assert profile["crash_month"] == (0, 4, None, None, None, None)


def test_detects_new_labels_per_column(spark, feed, deliver_with_crash):
    job = NewLabelMonitor(feed, table(spark, [report(weather_condition="clear ")]))
    first_seen = datetime(2025, 1, 1)
    last_seen = datetime(2025, 1, 9)
    first_batch = [report(received_at=last_seen, alignment="dry", road_defect=None)]
    second_batch = [
        report(received_at=first_seen, alignment=" DRY", road_defect=" ")
    ] * 2
    deliver_with_crash(job, first_batch, second_batch, (SummaryTable, "apply"))
    assert collect_sorted_rows(job.labels.read()) == [
        ("alignment", "DRY", 3, first_seen, last_seen),
        ("road_defect", "", 2, first_seen, first_seen),
    ]
