"""Parsers for raw string columns. Malformed values return null and never fail a job.

Each parser validates the format before casting: a cast alone is more permissive than the
rules allow, and failed casts incur the overhead of one exception per value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, substring_index, trim, when

from skyetl.functions import ColumnLike, as_column

# Stations report "T" for a trace, an amount too small to measure; it is stored as TRACE_AMOUNT.
TRACE_TEXT = "T"
TRACE_AMOUNT = 0.001

_UNSIGNED = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_PADDED_NUMBER = rf" *[+-]?{_UNSIGNED}(?:[eE][+-]?[0-9]+)? *"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def _full_match(text: ColumnLike, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A{pattern}\z")


def whole_number(text: ColumnLike, data_type: str = "int") -> Column:
    """Parse a plain decimal, optionally signed or space-padded, and truncate it toward zero.

    ``12.75`` returns 12; ``1e2`` and ``1,020`` return null.
    """
    integer_part = concat(substring_index(trim(text), ".", 1), lit(".0"))
    is_valid_format = _full_match(text, rf" *[+-]?{_UNSIGNED} *")
    return when(is_valid_format, integer_part.try_cast("double").try_cast(data_type))


def finite_number(text: ColumnLike) -> Column:
    """Parse a finite double with optional sign, padding and exponent. ``12f``, ``NaN`` and ``1e999`` return null."""
    number = as_column(text).try_cast("double")
    return when(_full_match(text, _PADDED_NUMBER) & (F.abs(number) < math.inf), number)


def truth_value(text: ColumnLike) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case and padding. ``y`` and ``1`` return null."""
    return when(
        _full_match(text, " *(?i:true|false) *"), as_column(text).try_cast("boolean")
    )


def is_plain_decimal(text: ColumnLike) -> Column:
    """Check whether the text contains only digits, with an optional decimal point and leading minus sign."""
    return _full_match(text, rf"-?{_UNSIGNED}")


def reading(text: ColumnLike) -> Column:
    """Parse a station measurement as a float. Flagged values such as ``12s`` or ``VRB`` return null."""
    text = as_column(text)
    trace = lit(TRACE_AMOUNT).cast("float")
    return when(is_plain_decimal(text), text.try_cast("float")).when(
        text == TRACE_TEXT, trace
    )


def duration_minutes(text: ColumnLike) -> Column:
    """Parse ``hours:minutes`` as total minutes, or null if either is non-numeric. Extra parts are ignored."""
    hours = substring_index(text, ":", 1)
    minutes = substring_index(substring_index(text, ":", 2), ":", -1)
    is_valid_format = _full_match(text, rf"{_PADDED_NUMBER}:{_PADDED_NUMBER}(?s::.*)?")
    return when(
        is_valid_format, hours.try_cast("double") * 60 + minutes.try_cast("double")
    )


def strict_date(text: ColumnLike) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    return when(_full_match(text, _DATE), as_column(text).try_cast("date"))


def strict_wall_clock(text: ColumnLike) -> Column:
    """Parse a valid local timestamp in the exact format ``yyyy-MM-ddTHH:mm:ss``."""
    is_valid_format = _full_match(text, rf"{_DATE}T{_CLOCK}:[0-5][0-9]")
    return when(is_valid_format, as_column(text).try_cast("timestamp_ntz"))


def minute_of_day(text: ColumnLike) -> Column:
    """Parse ``HH:mm`` (00:00 to 23:59, optionally space-padded) as minutes since midnight."""
    time_text = trim(text)
    minutes = time_text.substr(1, 2).try_cast("int") * 60 + time_text.substr(
        4, 2
    ).try_cast("int")
    return when(_full_match(time_text, _CLOCK), minutes)


def clock_on_date(date: ColumnLike, text: ColumnLike) -> Column:
    """Combine a date and a local ``HH:mm`` time into a ``timestamp_ntz``."""
    return as_column(date).cast("timestamp_ntz") + minute_of_day(text) * expr(
        "INTERVAL 1 MINUTE"
    )
