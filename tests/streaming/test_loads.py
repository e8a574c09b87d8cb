from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from crashmart.streaming.arrivals import IdempotentAppendTable
from crashmart.streaming.loads import CleanIngest, CsvIngest
from tests.builders import make_csv_line, report, table, write_csv
from tests.comparison import collect_sorted_rows
from tests.faults import inject_failure


@pytest.fixture
def history(spark):
    return table(spark, [report(damage="$10 - $20"), report(damage="$30 - $45")])


def test_csv_ingest_loads_records_exactly_once_across_restart(feed):
    job = CsvIngest(feed)
    write_csv(Path(feed.source, "b.csv"), [make_csv_line(), make_csv_line(), '"open'])
    with inject_failure(
        IdempotentAppendTable, "append", after_running=True
    ), pytest.raises(StreamingQueryException):
        job.start().awaitTermination()
    write_csv(Path(feed.source, "a.csv"), ["", make_csv_line(num_units="two")])
    job.start().awaitTermination()
    assert collect_sorted_rows(job.raw.read().select("file_name", "num_units")) == [
        ("a.csv", None),
        ("b.csv", 2),
        ("b.csv", 2),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [("b.csv", 4, '"open')]


def test_clean_ingest_deduplicates_reports_across_restart(
    feed, history, deliver_with_crash
):
    job = CleanIngest(feed, history)
    undated_report = report(crash_date=None, damage=None)
    first_batch = [report(), report(), undated_report]
    second_batch = [
        report(weather_condition=" clear", batch_id="later"),
        undated_report,
        undated_report | {"damage": "UP TO $5"},
    ]
    deliver_with_crash(
        job, first_batch, second_batch, (IdempotentAppendTable, "append")
    )
    cleaned_df = job.clean.read().select("crash_year", "damage_min", "damage_max")
    assert collect_sorted_rows(cleaned_df) == [
        (None, 10, 32.5),
        (None, 10, 32.5),
        (2023, 501, 1500),
    ]
