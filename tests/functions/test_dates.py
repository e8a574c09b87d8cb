from datetime import datetime

import pytest

from crashmart.functions import dates
from crashmart.operators.columns import create_small_dataframe
from tests.builders import DST_GAP_TIME, evaluate_scalar_function
from tests.comparison import JOB_FAILURE_EXCEPTIONS


def test_lenient_parsing_accepts_supported_formats(spark):
    expected = {
        "7/4/2023 1:00:00 pm": datetime(2023, 7, 4, 13),
        "\t01/01/2020 12:00:00 AM ": datetime(2020, 1, 1),
        "02/29/2020 12:00:00 Pm": datetime(2020, 2, 29, 12),
        "03/12/2023 02:30:00 AM": DST_GAP_TIME,
        "2023-07-29": datetime(2023, 7, 29),
        "2023-07-29 23:59:59": datetime(2023, 7, 29, 23, 59, 59),
        "2023-03-12T02:30:00": DST_GAP_TIME,
    }
    assert (
        evaluate_scalar_function(spark, dates.parse_timestamp_lenient, expected)
        == expected
    )


def test_lenient_parsing_returns_null_for_invalid_dates_and_unsupported_formats(spark):
    invalid = [
        "02/30/2021 01:00:00 PM",
        "1/1/2021 13:00:00 PM",
        "1/1/2021 0:30:00 AM",
        "2021-01-01 24:00:00",
    ]
    unsupported = [
        "06/14/2020",
        "2023-7-29",
        "2023-07-29 13:00",
        "2023-07-29T13:00:00Z",
        "0000-01-01",
        "soon",
        "",
        None,
    ]
    assert set(
        evaluate_scalar_function(
            spark, dates.parse_timestamp_lenient, invalid + unsupported
        ).values()
    ) == {None}


def test_strict_parsing_accepts_only_one_format(spark):
    expected = {"7/4/2023 1:00:00 PM": datetime(2023, 7, 4, 13), None: None}
    assert evaluate_scalar_function(spark, dates.parse_timestamp, expected) == expected
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match="2023-07-04"):
        evaluate_scalar_function(spark, dates.parse_timestamp, ["2023-07-04"])


def test_epoch_millis_rounds_down_and_ignores_session_time_zone(spark):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 999_500): -1,
        DST_GAP_TIME: 1_678_588_200_000,
    }
    assert (
        evaluate_scalar_function(spark, dates.epoch_millis, expected, "TIMESTAMP_NTZ")
        == expected
    )


def test_from_epoch_millis_returns_null_when_out_of_range(spark):
    expected = {1_678_588_200_000: DST_GAP_TIME, 2**63 - 1: None}
    assert (
        evaluate_scalar_function(spark, dates.from_epoch_millis, expected, "BIGINT")
        == expected
    )


def test_timestamp_arithmetic_ignores_dst(spark):
    df = create_small_dataframe(
        spark,
        [(datetime(2023, 3, 12, 1), DST_GAP_TIME)],
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
    )
    lag, hour = df.select(
        dates.micros_between("a", "b"), dates.truncate_to_hour("b")
    ).first()
    assert (lag, hour) == (90 * dates.MICROS_PER_MINUTE, datetime(2023, 3, 12, 2))
