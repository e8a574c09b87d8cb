from collections import Counter
from datetime import datetime

import pytest

from crashmart.plans import cleaning
from crashmart.schema import CLEAN_SCHEMA, REPORT_COLUMNS, build_schema
from tests.builders import DST_GAP_TIME, report, table, write_inputs
from tests.comparison import (
    JOB_FAILURE_EXCEPTIONS,
    count_row_occurrences,
    collect_sorted_rows,
)

# Input (date, weather, damage) and expected (year, day, weather, damage bounds). The mode is tied between 501
# and 1500, and the median is (401 + 1500) / 2; deduplicating before imputation would give 1500 and 401.
CLEANING_CASES = [
    (
        (datetime(2023, 7, 29, 13), " CLEAR ", "$501 - $1,500"),
        (2023, 29, "clear", 501, 1500),
    ),
    ((datetime(2023, 7, 29, 13), "clear", "$501 - $1,500"), None),
    (
        (datetime(2023, 7, 29, 13, 30), "CLEAR", "$501 - $1,500"),
        (2023, 29, "clear", 501, 1500),
    ),
    ((datetime(2020, 1, 1), "RAIN", "OVER $1,500"), (2020, 1, "rain", 1500, 950.5)),
    (
        (datetime(2020, 2, 29, 12), "SNOW", " over $9,000 "),
        (2020, 29, "snow", 1500, 950.5),
    ),
    (
        (datetime(2021, 12, 31, 23, 59, 59), None, "OVER $1,500"),
        (2021, 31, None, 1500, 950.5),
    ),
    ((None, "RAIN", "$500 OR LESS"), (None, None, "rain", 501, 950.5)),
    ((DST_GAP_TIME, " ", None), (2023, 12, "", 501, 950.5)),
    ((datetime(2022, 6, 1), "RAIN", "$100 - $200"), (2022, 1, "rain", 100, 200)),
    ((datetime(2022, 6, 2), "RAIN", "$200 - $300"), (2022, 2, "rain", 200, 300)),
    ((datetime(2022, 6, 3), "RAIN", "$300 - $401"), (2022, 3, "rain", 300, 401)),
]


def test_cleaning_steps_run_in_order(spark):
    raw = (
        report(crash_date=timestamp, weather_condition=weather, damage=damage)
        for (timestamp, weather, damage), _ in CLEANING_CASES
    )
    cleaned_df = cleaning.clean(table(spark, raw))
    assert cleaned_df.schema.simpleString() == CLEAN_SCHEMA.simpleString()
    actual = cleaned_df.select(
        "crash_year",
        "crash_day_of_month",
        "weather_condition",
        "damage_min",
        "damage_max",
    )
    assert count_row_occurrences(actual) == Counter(
        expected for _, expected in CLEANING_CASES if expected
    )


def test_all_null_damage_bound_is_not_imputed(spark):
    cleaned_df = cleaning.clean(
        table(spark, [report(damage="OVER"), report(damage=None)])
    )
    assert (
        collect_sorted_rows(cleaned_df.select("damage_min", "damage_max"))
        == [(1500, None)] * 2
    )


def test_optional_columns_are_cast_before_deduplication(spark):
    raw = [
        report(age_of_driver=age) for age in ("40", " 4e1", "40.0", "40.5", "unknown")
    ]
    cleaned_df = cleaning.clean(
        table(spark, raw, build_schema([*REPORT_COLUMNS, "age_of_driver"]))
    )
    assert collect_sorted_rows(cleaned_df.select("age_of_driver")) == [(None,), (40,)]


def test_basic_cleaning_reports_null_counts_before_and_after(spark, tmp_path):
    typed = [
        report(id=1),
        report(id=2, damage="OVER", alignment=None),
        report(id=3, damage=None),
    ]
    cleaning.clean_records_basic(
        spark, write_inputs(tmp_path, typed_accidents=typed), str(tmp_path)
    )
    null_counts = spark.read.parquet(str(tmp_path / "null_report")).filter(
        "nulls_before > 0"
    )
    assert collect_sorted_rows(null_counts) == [
        ("alignment", 1, 1),
        ("damage_max", 2, 0),
        ("damage_min", 1, 0),
    ]


@pytest.mark.parametrize("job", [cleaning.clean_records, cleaning.damage_label_audit])
def test_strict_mode_fails_on_malformed_range(spark, data_dir, job):
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match="Malformed money range"):
        job(spark, data_dir, strict=True).collect()
