"""Parsing of money labels such as ``$401 - $900`` and ``OVER $1,500``.

The first matching rule determines a label's bounds:

=============  =====================================================  ==================
``missing``    null                                                   null
``over``       contains the substring OVER (case-insensitive)         1500 and null
``range``      has a ``$`` and starts with two integers around " - "  both, as written
``malformed``  any other label with ``$`` and ``-``                   null
``other``      anything else, such as ``UP TO $400``                  null
=============  =====================================================  ==================
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    raise_error,
    regexp_extract,
    replace,
    upper,
    when,
)

from crashmart.functions.names import ColumnOrName, as_column

# Lower bound for all open-ended labels, regardless of the amount in the label.
OPEN_ENDED_MINIMUM = 1500.0

# Matches an integer, allowing embedded dollar signs and commas and surrounding whitespace.
_AMOUNT = r"[\s$,]*+([+-]?[$,]*+[0-9][0-9$,]*+)[\s$,]*"
_SINGLE_AMOUNT = rf"(?U)\A{_AMOUNT}\z"
_RANGE = rf"(?U)\A{_AMOUNT} - {_AMOUNT}(?:\z| - \s*\S)"


def parse_currency(text: ColumnOrName) -> Column:
    """Parse an integer amount such as ``$1,500`` as a bigint, returning null for anything else."""
    return _strip_currency_formatting(
        regexp_extract(as_column(text), _SINGLE_AMOUNT, 1)
    ).try_cast("bigint")


def classify_money_label(label: ColumnOrName, strict: bool = False) -> Column:
    """Return the name of the rule that matches a label. With ``strict``, a malformed range fails the job."""
    label = as_column(label)
    parse_error = raise_error(concat(lit("Malformed money range: "), label))
    return (
        when(label.isNull(), "missing")
        .when(_is_open_ended(label), "over")
        .when(~(label.contains("$") & label.contains("-")), "other")
        .when(label.rlike(_RANGE), "range")
        .otherwise(parse_error if strict else "malformed")
    )


def parse_money_bounds(
    label: ColumnOrName, strict: bool = False
) -> tuple[Column, Column]:
    """Return a label's lower and upper bounds as doubles. With ``strict``, a malformed range fails the job."""
    label = as_column(label)
    is_open_ended = _is_open_ended(label)
    is_range_candidate = label.contains("$") & label.contains(" - ")
    if strict:
        is_range_candidate = classify_money_label(label, strict=True) == "range"

    def extract_bound(group_index: int, open_ended_value: float | None) -> Column:
        amount = _strip_currency_formatting(
            regexp_extract(label, _RANGE, group_index)
        ).try_cast("double")
        return when(is_open_ended, open_ended_value).when(is_range_candidate, amount)

    return extract_bound(1, OPEN_ENDED_MINIMUM), extract_bound(2, None)


def _is_open_ended(label: Column) -> Column:
    return upper(label).contains("OVER")


def _strip_currency_formatting(amount: Column) -> Column:
    return replace(replace(amount, lit("$")), lit(","))
