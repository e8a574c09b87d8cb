from fractions import Fraction
from itertools import product

import pytest

from crashmart.functions.numbers import to_integer, to_integer_lenient
from tests.builders import evaluate_scalar_function
from tests.comparison import JOB_FAILURE_EXCEPTIONS, get_physical_plan


def test_lenient_conversion_parses_integers_and_returns_null_otherwise(spark):
    expected = {
        "25": 25,
        "25.0": 25,
        "\u00a0+25 ": 25,
        "4e1": 40,
        "-1": -1,
        "0e999999999999": 0,
    }
    expected |= {
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.0": -(2**63),
        "9007199254740993.0": 2**53 + 1,
    }
    invalid = [
        "25.5",
        "25d",
        "NaN",
        "",
        ".",
        "1,000",
        "0x10",
        "٣",
        str(2**63),
        "1e-999999999",
        "1e999999999",
        None,
    ]
    expected |= dict.fromkeys([*invalid, "1." + "0" * 40 + "1"])
    assert evaluate_scalar_function(spark, to_integer_lenient, expected) == expected


def test_decimal_formats_match_exact_arithmetic(spark):
    parts = (
        ["", "-"],
        ["0", "7", "120", "007"],
        ["", ".", ".0", ".50", ".025"],
        ["", "e0", "E+2", "e-1", "e18"],
    )
    values = {text: Fraction(text) for text in map("".join, product(*parts))}
    expected = {
        text: int(v) if v.is_integer() and abs(v) < 2**63 else None
        for text, v in values.items()
    }
    assert evaluate_scalar_function(spark, to_integer_lenient, expected) == expected


def test_numeric_columns_are_converted_without_regex(spark):
    expected = {
        -3.0: -3,
        0.5: None,
        2.0**62: 2**62,
        2.0**63: None,
        -(2.0**63): -(2**63),
        float("inf"): None,
    }
    assert (
        evaluate_scalar_function(spark, to_integer_lenient, expected, "DOUBLE")
        == expected
    )
    assert evaluate_scalar_function(spark, to_integer, [2**63 - 1], "BIGINT") == {
        2**63 - 1: 2**63 - 1
    }
    assert "RLIKE" not in get_physical_plan(
        spark.range(3).selectExpr("id / 1 AS x").select(to_integer("x").alias("n"))
    )


def test_strict_conversion_returns_null_for_null_and_nan(spark):
    converted = evaluate_scalar_function(
        spark, to_integer, [2.0, 1e7, None, float("nan")], "DOUBLE"
    )
    assert list(converted.values()) == [2, 10_000_000, None, None]


def test_strict_conversion_raises_on_fractional_value(spark):
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match=r"Not a whole number: 2\.5"):
        evaluate_scalar_function(spark, to_integer, [2.5], "DOUBLE")
