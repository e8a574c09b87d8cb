import pytest
from pyspark.sql.functions import struct

from crashmart.functions.money import (
    parse_money_bounds,
    classify_money_label,
    parse_currency,
)
from tests.builders import evaluate_scalar_function
from tests.comparison import JOB_FAILURE_EXCEPTIONS

VALID_LABELS = {
    None: ("missing", None, None),
    " over $9,000 ": ("over", 1500, None),
    "ROLLOVER": ("over", 1500, None),
    "OVER $1,000 - $2,000": ("over", 1500, None),
    "\t$501 - $1,500\u00a0": ("range", 501, 1500),
    "$900 - 401": ("range", 900, 401),
    "$1 - $2 - later": ("range", 1, 2),
    "-$5 - $7": ("range", -5, 7),
    "UP TO $400": ("other", None, None),
    "300 - 800": ("other", None, None),
    "$300 \N{EN DASH} $800": ("other", None, None),
    "": ("other", None, None),
}
MALFORMED_LABELS = [
    "$501-$1,500",
    "$1.50 - $2",
    "$700 - OPEN",
    "-$5",
    "$1 - ",
    "$1 - $2 - ",
]


def split(label, strict=False):
    return struct(
        classify_money_label(label, strict), *parse_money_bounds(label, strict)
    )


def test_classifies_labels_and_parses_bounds(spark):
    expected = VALID_LABELS | dict.fromkeys(MALFORMED_LABELS, ("malformed", None, None))
    assert evaluate_scalar_function(spark, split, expected) == expected


def test_strict_mode_raises_only_on_malformed_range(spark):
    assert (
        evaluate_scalar_function(
            spark, lambda label: split(label, strict=True), VALID_LABELS
        )
        == VALID_LABELS
    )
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match="Malformed money range"):
        evaluate_scalar_function(
            spark,
            lambda label: parse_money_bounds(label, strict=True)[1],
            ["$501-$1,500"],
        )


def test_parse_currency_accepts_only_whole_dollar_amounts(spark):
    expected = {
        "$1,500": 1500,
        " -$5 ": -5,
        "$12.50": None,
        "$": None,
        "€3": None,
        None: None,
    }
    assert evaluate_scalar_function(spark, parse_currency, expected) == expected
