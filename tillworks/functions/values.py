"""Parse dates, timestamps, numbers and money from text. Invalid input becomes null and never raises.

Spark's casts accept more than the input formats allow ("2024" as a date, "1d" as a number), so each
parser validates the format first. None depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    when,
)

from tillworks.schemas import MONEY

WHITESPACE_CHARS = " \t\r\n"
SECONDS_PER_DAY = 86_400

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:infinity|inf))"
)
_NAN_PATTERN = r"[+-]?(?i:nan)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the text fully matches `pattern`, ignoring surrounding whitespace as Spark's casts do."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}(?:{pattern}){_WHITESPACE_PATTERN}\z")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces, tabs and line breaks."""
    return text.isNull() | _matches_pattern(text, "")


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE_CHARS))


def parse_date(text: Column) -> Column:
    """Parse a leading year-month-day date, ignoring any suffix that starts with a space or T."""
    return when(
        _matches_pattern(text, f"{_DATE_PATTERN}(?s:[ T].*+)?"), text.try_cast("date")
    )


def parse_bare_date(text: Column) -> Column:
    """Parse a year-month-day date with no trailing text."""
    return when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a UTC timestamp from a date and an optional time with up to microsecond precision."""
    utc_suffix = when(
        _matches_pattern(text, f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}"), "Z"
    ).when(_matches_pattern(text, _DATE_PATTERN), " 00:00:00Z")
    return concat(strip_whitespace(text), utc_suffix).try_cast("timestamp")


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from an optional sign and digits. Values such as "3.0" become null."""
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse a double from decimal or scientific notation, or from nan, inf or infinity (case-insensitive)."""
    return when(_matches_pattern(text, _NUMBER_PATTERN), text.try_cast("double")).when(
        _matches_pattern(text, _NAN_PATTERN), float("nan")
    )


def to_money(number: Column, decimal_type: str = MONEY) -> Column:
    """Round to cents, half away from zero. NaN, infinite and out-of-range amounts become null.

    Rounding applies to the shortest decimal representation, so 2.675 gives 2.68 even though the
    nearest double is slightly below 2.675.
    """
    return number.try_cast(decimal_type)


def convert(value: Column, from_type: str, to_type: str) -> Column:
    """Convert a string or an unrounded amount to the target type."""
    if from_type == to_type:
        return value
    if to_type.startswith("decimal"):
        return to_money(
            parse_number(value) if from_type == "string" else value, to_type
        )
    parsers = {
        "date": parse_date,
        "timestamp": parse_time,
        "int": parse_integer,
        "double": parse_number,
    }
    return parsers[to_type](value)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def epoch_week(timestamp: Column | str) -> Column:
    """Return the number of whole weeks between the epoch and a timestamp."""
    return time_bucket(timestamp, 7 * SECONDS_PER_DAY).cast("int")
