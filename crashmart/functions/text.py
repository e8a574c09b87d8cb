"""String functions for normalizing and parsing labels."""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    get,
    lit,
    lower,
    split,
    upper,
    when,
)

from crashmart.functions.names import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` removes only spaces."""
    return btrim(as_column(text), lit(WHITE_SPACE))


def normalize_lower(text: ColumnOrName) -> Column:
    """Trim the text and convert it to lowercase."""
    return lower(trim(text))


def normalize_upper(text: ColumnOrName) -> Column:
    """Trim the text and convert it to uppercase."""
    return upper(trim(text))


def null_if_token(text: ColumnOrName, tokens: list[str] | Column) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    text = as_column(text)
    return when(~array_contains(lit(tokens), text), text)


def classify_contains(
    text: ColumnOrName, rules: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label in ``rules`` whose substrings all occur in the text.

    Falls back to ``default`` if no rule matches. Nulls are preserved.
    """
    text = as_column(text)
    case_expr = when(text.isNull(), None)
    for label, substrings in rules.items():
        case_expr = case_expr.when(
            reduce(operator.and_, map(text.contains, substrings)), label
        )
    return case_expr.otherwise(default)


def split_pick(text: ColumnOrName, separator: str, index: int) -> Column:
    """Split on a literal separator and return the part at the zero-based ``index``, or null if out of range."""
    return get(split(as_column(text), re.escape(separator)), index)
