"""Functions for timestamps without a time zone (``TIMESTAMP_NTZ``).

Many Spark date functions convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. The functions in this module are independent of the session time zone.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    raise_error,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from crashmart.functions.names import ColumnOrName, as_column
from crashmart.functions.text import trim

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Supported range in epoch milliseconds: the start of year 1 to the end of year 9999.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999
_YEAR = r"(?!0000)\d{4}"


@dataclass(frozen=True)
class TimeFormat:
    """A Spark datetime pattern and a regex that the input must fully match before it is parsed."""

    pattern: str
    shape: str = ".*"

    def parse(self, text: ColumnOrName) -> Column:
        """Parse text as a timestamp in this format, returning null if it is invalid."""
        text = as_column(text)
        utc_timestamp = try_to_timestamp(
            concat(text, lit(" Z")), lit(f"{self.pattern} X")
        )
        return when(
            text.rlike(rf"\A(?:{self.shape})\z"),
            _from_epoch_micros(unix_micros(utc_timestamp)),
        )


US_TIMESTAMP = TimeFormat(
    "M/d/yyyy h:mm:ss a", rf"\d\d?/\d\d?/{_YEAR} \d\d?:\d\d:\d\d [AaPp][Mm]"
)
ISO_DATE = TimeFormat("yyyy-MM-dd", rf"{_YEAR}-\d\d-\d\d")
ISO_TIMESTAMP = TimeFormat(
    "yyyy-MM-dd[ ]['T']HH:mm:ss", rf"{_YEAR}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
)
COMMON_FORMATS = (US_TIMESTAMP, ISO_DATE, ISO_TIMESTAMP)


def parse_timestamp(
    text: ColumnOrName, time_format: TimeFormat = US_TIMESTAMP
) -> Column:
    """Parse text as a timestamp in the given format. Nulls are preserved; invalid values fail the job."""
    text = as_column(text)
    parse_error = raise_error(
        concat(lit(f"Not a time in the form {time_format.pattern}: "), text)
    )
    return when(text.isNotNull(), coalesce(time_format.parse(text), parse_error))


def parse_timestamp_lenient(
    text: ColumnOrName, formats: Sequence[TimeFormat] = COMMON_FORMATS
) -> Column:
    """Trim and parse text with the first matching format. Malformed or invalid dates return null."""
    trimmed = trim(text)
    return coalesce(*(time_format.parse(trimmed) for time_format in formats))


def year_of(time: ColumnOrName) -> Column:
    """Return the calendar year as a bigint."""
    return year(as_column(time)).cast("bigint")


def day_of_month(time: ColumnOrName) -> Column:
    """Return the day of the month as a bigint."""
    return dayofmonth(as_column(time)).cast("bigint")


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    time = as_column(time)
    return timestamp_add("HOUR", hour(time), time.cast("date").cast("timestamp_ntz"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (_seconds_between(start, end) * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the microseconds since 1970-01-01 00:00."""
    return micros_between(_epoch(), time)


def epoch_millis(time: ColumnOrName) -> Column:
    """Return the milliseconds since 1970-01-01 00:00, rounded down."""
    return floor(_seconds_between(_epoch(), time) * 1000).cast("bigint")


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    millis = as_column(millis)
    return when(
        millis.between(_FIRST_MILLI, _LAST_MILLI),
        _from_epoch_micros((millis * 1000).cast("bigint")),
    )


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _from_epoch_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, _epoch())


def _seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)")
