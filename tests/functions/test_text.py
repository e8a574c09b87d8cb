from functools import partial

from crashmart.functions import text
from tests.builders import evaluate_scalar_function


def test_trim_strips_only_surrounding_unicode_whitespace(spark):
    expected = {
        f"{space}a{space}b{space}{space}": f"a{space}b" for space in text.WHITE_SPACE
    }
    expected |= {
        "": "",
        " \t": "",
        "~x": "~x",
        "é": "é",
        "\u200bx": "\u200bx",
        "x\x1f": "x\x1f",
        None: None,
    }
    assert evaluate_scalar_function(spark, text.trim, expected) == expected


def test_case_normalization_handles_non_ascii_characters(spark):
    assert evaluate_scalar_function(spark, text.normalize_lower, [" NÉVOA\n"]) == {
        " NÉVOA\n": "névoa"
    }
    assert evaluate_scalar_function(spark, text.normalize_upper, ["\u00a0névoa"]) == {
        "\u00a0névoa": "NÉVOA"
    }


def test_null_if_token_requires_exact_match(spark):
    expected = {"NA": None, "": None, " NA": " NA", "na": "na", None: None}
    assert (
        evaluate_scalar_function(
            spark, partial(text.null_if_token, tokens=["", "NA"]), expected
        )
        == expected
    )


def test_classify_contains_uses_first_rule_matching_all_substrings(spark):
    classify = partial(
        text.classify_contains,
        rules={"over": ["OVER"], "range": ["$", "-"]},
        default="other",
    )
    expected = {
        "OVER $1 - $2": "over",
        "$1-2": "range",
        "1 - 2": "other",
        "": "other",
        None: None,
    }
    assert evaluate_scalar_function(spark, classify, expected) == expected


def test_split_pick_uses_literal_separator_and_returns_null_when_out_of_bounds(spark):
    expected = {"a.|b.|c": "b", "a.|": "", "ab": None, None: None}
    assert (
        evaluate_scalar_function(
            spark, partial(text.split_pick, separator=".|", index=1), expected
        )
        == expected
    )
