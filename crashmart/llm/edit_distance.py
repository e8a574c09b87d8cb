"""Banded bit-parallel edit distance (Myers 1999, Hyyrö 2003) as a Spark SQL expression."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    ceil,
    encode,
    getbit,
    least,
    lit,
    log2,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substr,
    transform,
    when,
)

_CODE_POINT_BYTES = 4
# The band's bit vector plus the carry bit from its addition must fit in a signed 64-bit integer.
MAX_EDIT_DISTANCE = 30


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly or in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def encode_fixed_width(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, which allows random access to code points."""
    return encode(text, "UTF-32")


def count_code_points(encoded: Column) -> Column:
    """Return the number of code points in UTF-32 encoded text."""
    return shiftright(F.length(encoded), _CODE_POINT_BYTES.bit_length() - 1)


def part(encoded: Column, start: Column | int, length: Column | int) -> Column:
    """Slice ``length`` code points from UTF-32 encoded text, beginning at the zero-based index ``start``."""
    return substr(
        encoded, lit(start * _CODE_POINT_BYTES + 1), lit(length * _CODE_POINT_BYTES)
    )


def edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two strings in code points, capped at ``limit + 1``."""
    if not 0 <= limit <= MAX_EDIT_DISTANCE:
        raise ValueError(f"The limit must lie between 0 and {MAX_EDIT_DISTANCE}")

    def strip_common_prefix(pair: Column) -> Column:
        def get_suffixes(prefix_len: Column) -> Column:
            return struct(
                *(
                    substr(pair[side], prefix_len * _CODE_POINT_BYTES + 1).alias(side)
                    for side in "ab"
                )
            )

        return evaluate_once(_common_prefix_length(pair["a"], pair["b"]), get_suffixes)

    trimmed = evaluate_once(
        struct(
            encode_fixed_width(left).alias("a"), encode_fixed_width(right).alias("b")
        ),
        strip_common_prefix,
    )
    return evaluate_once(
        trimmed, lambda pair: _banded_distance(pair["a"], pair["b"], limit)
    )


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Find the length of the common prefix in code points using binary search."""
    min_len = least(count_code_points(a), count_code_points(b))
    exponents = sequence(ceil(log2(min_len + 1)).cast("int"), lit(0), lit(-1))
    steps = transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )

    def extend_prefix(prefix_len: Column, step: Column) -> Column:
        is_match = (prefix_len + step <= min_len) & (
            part(a, prefix_len, step) == part(b, prefix_len, step)
        )
        return when(is_match, prefix_len + step).otherwise(prefix_len)

    return aggregate(steps, lit(0), extend_prefix)


def _banded_distance(a: Column, b: Column, limit: int) -> Column:
    """Compute the edit distance within a band of ``2 * limit + 1`` diagonals, one code point of ``b`` at a time.

    Bit ``k`` represents the row at offset ``k - limit`` below the main diagonal. ``up`` and ``down`` are the bit
    vectors of +1 and -1 vertical deltas (VP and VN). ``distance`` tracks the diagonal that ends in the last cell.
    It never decreases, so the remaining columns are skipped once it exceeds the limit.
    """
    band_mask = lit(2 ** (2 * limit + 1) - 1).cast("bigint")
    padding_mask = lit(2**limit - 1).cast("bigint")
    length_diff = count_code_points(a) - count_code_points(b)

    def build_state(vp: Column, vn: Column, distance: Column) -> Column:
        return struct(vp.alias("up"), vn.alias("down"), distance.alias("distance"))

    def advance_column(state: Column, column: Column) -> Column:
        vp, vn = state["up"], state["down"]

        def build_match_mask(code_point: Column) -> Column:
            rows = (column + (bit - limit) for bit in range(2 * limit + 1))
            matches = ((row >= 0) & (part(a, row, 1) == code_point) for row in rows)
            return reduce(
                operator.add,
                (shiftleft(hit.cast("bigint"), bit) for bit, hit in enumerate(matches)),
            )

        def build_zero_diagonal_mask(eq_mask: Column) -> Column:
            return (
                (eq_mask.bitwiseAND(vp) + vp)
                .bitwiseXOR(vp)
                .bitwiseOR(eq_mask)
                .bitwiseOR(vn)
                .bitwiseAND(band_mask)
            )

        def update_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            d0_shifted = shiftright(d0, 1)
            return build_state(
                d0.bitwiseAND(vp)
                .bitwiseOR(bitwise_not(d0_shifted.bitwiseOR(hp)))
                .bitwiseAND(band_mask),
                d0_shifted.bitwiseAND(hp),
                state["distance"] + 1 - getbit(d0, limit + length_diff),
            )

        next_state = evaluate_once(
            evaluate_once(
                evaluate_once(part(b, column, 1), build_match_mask),
                build_zero_diagonal_mask,
            ),
            update_state,
        )
        return when((state["distance"] > limit) | (column < 0), state).otherwise(
            next_state
        )

    columns = sequence(lit(-1), count_code_points(b) - 1)
    initial_state = build_state(
        band_mask - padding_mask, padding_mask, F.abs(length_diff)
    )
    return aggregate(
        columns,
        initial_state,
        advance_column,
        lambda state: least(state["distance"], lit(limit + 1)),
    )
