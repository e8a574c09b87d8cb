"""Check that jobs comparing full rows scale their task count with input size without changing their results."""

from datetime import datetime, timedelta
from unittest.mock import patch

import pytest

from crashmart.catalog import discover_jobs
from crashmart.operators import duplicates
from crashmart.plans.trends import circumstance_trends
from crashmart.session import ROWS_PER_TASK, get_rows_per_task, session_settings
from tests.builders import make_edge_case_reports, report, write_inputs
from tests.comparison import assert_same_rows, run_sql
from tests.plans.test_sql_agreement import get_job_sql
from tests.tasks import tasks_per_stage

JOBS = [
    "table_overview",
    "circumstance_trends",
    "clean_records",
    "daily_spikes",
    "drop_duplicates",
    "refresh_clean_table",
    "weather_day_effect",
    "top_causes_by_year",
]


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize("name", JOBS)
def test_full_row_grouping_limits_rows_per_task(spark, tmp_path, name):
    unique_rows = [
        report(crash_date=datetime(2022, 11, 1) + timedelta(hours=7 * n))
        for n in range(200)
    ]
    batch_metadata = {"batch_id": "2025-01-01", "received_at": datetime(2025, 1, 1)}
    data_dir = write_inputs(
        tmp_path,
        raw_accidents=[
            *unique_rows,
            *unique_rows[:20],
            *[report()] * 60,
            *make_edge_case_reports(),
        ],
        typed_accidents=[report(id=n) for n in range(30)],
        crash_deliveries=[
            row | batch_metadata
            for row in (
                *unique_rows[:40],
                *[report(num_units=3)] * 30,
                report(damage=None),
            )
        ],
    )
    job = discover_jobs()[name]
    with tasks_per_stage(spark) as task_counts:
        assert_same_rows(job(spark, data_dir), run_sql(get_job_sql(job), data_dir))
    assert max(task_counts) >= len(unique_rows) / get_rows_per_task(spark)


def test_circumstance_trends_shuffles_full_rows_only_for_duplicates(spark, tmp_path):
    unique_rows = [
        report(crash_date=datetime(2020, 1, 1) + timedelta(days=7 * n))
        for n in range(200)
    ]
    duplicate_rows = [
        report(alignment=None),
        report(alignment=" curve"),
        {"crash_date": datetime(2021, 7, 1)},
    ] * 2
    data_dir = write_inputs(
        tmp_path, raw_accidents=[*unique_rows, *duplicate_rows, {}, {}]
    )
    with (
        session_settings(spark, {ROWS_PER_TASK: "20"}),
        patch.object(
            duplicates, "partition_by_key", wraps=duplicates.partition_by_key
        ) as partition_spy,
    ):
        assert_same_rows(
            circumstance_trends(spark, data_dir),
            run_sql(get_job_sql(circumstance_trends), data_dir),
        )
    shuffled_dfs = [call.args[0] for call in partition_spy.call_args_list]
    assert [df.count() for df in shuffled_dfs if "crash_date" in df.columns] == [
        len(duplicate_rows)
    ]
