"""Exact integer parsing, without rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    raise_error,
    regexp_extract,
    rint,
    substring_index,
    translate,
    typeof,
    when,
)

from crashmart.functions.names import ColumnOrName, as_column
from crashmart.functions.text import trim

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Fast path: nearly all counts use this format and can skip the general decimal check.
_WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.0*)?\z"


def to_integer_lenient(value: ColumnOrName) -> Column:
    """Convert a number or decimal string (``25``, `` 25.0``, ``4e1``) to a bigint if its value is integral.

    Fractional, non-numeric and out-of-range values return null.
    """
    value = as_column(value)
    text = value.cast("string")
    double_value = value.try_cast("double")
    trimmed = trim(text)
    # The type is known at planning time, so the optimizer prunes the branches for other types.
    return (
        when(
            typeof(value).isin("tinyint", "smallint", "int", "bigint"),
            value.try_cast("bigint"),
        )
        .when(
            typeof(value).isin("float", "double"),
            when(_is_integral(double_value), double_value.try_cast("bigint")),
        )
        .when(
            text.rlike(_WHOLE_NUMBER_PATTERN),
            substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(trimmed.rlike(DECIMAL_PATTERN), _parse_integral_decimal(trimmed))
    )


def to_integer(value: ColumnOrName) -> Column:
    """Like :func:`to_integer_lenient`, but fail the job on any unconvertible value other than null or NaN."""
    text = as_column(value).cast("string")
    parse_error = raise_error(concat(lit("Not a whole number: "), text))
    return coalesce(to_integer_lenient(value), when(text != "NaN", parse_error))


def _is_integral(value: Column) -> Column:
    return (value == rint(value)) & (value < 2.0**63)


def _parse_integral_decimal(text: Column) -> Column:
    """Parse a decimal string as a bigint if its exponent and trailing zeros cancel out all decimal places.

    Counting digits keeps the check exact where a double or fixed-precision decimal would lose a tiny fraction.
    """
    decimal_places = length(regexp_extract(text, r"\.([0-9]*)", 1))
    trailing_zeros = length(
        regexp_extract(translate(text, ".", ""), r"[1-9](0*+)(?:[eE]|\z)", 1)
    )
    exponent = coalesce(regexp_extract(text, r"[eE](.+)", 1).try_cast("double"), lit(0))
    is_zero = text.rlike(r"\A[+-]?[0.]++(?:[eE]|\z)")
    integer_value = text.try_cast("decimal(38, 0)").try_cast("bigint")
    return when(is_zero, 0).when(
        exponent + trailing_zeros >= decimal_places, integer_value
    )
