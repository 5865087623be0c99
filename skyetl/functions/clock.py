"""Date and time arithmetic that is independent of the session time zone.

Wall-clock times (``timestamp_ntz``) and instants (``timestamp``) are both converted to epoch
offsets. ``timestampdiff`` and ``date_trunc`` are avoided because they use the session time zone
and shift wall-clock times that fall in its daylight saving time (DST) gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    make_date,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from skyetl.functions import ColumnLike, as_column

# Durations in microseconds, the time unit used by all operators.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamps span +/-292,000 years. Reserve one year so that windows around an event cannot overflow.
_MAX_EPOCH_SECONDS = (2**63 - 366 * DAY) // SECOND


def wall_clock_to_micros(wall_clock: ColumnLike) -> Column:
    """Convert a wall-clock time to microseconds since 1970-01-01 00:00."""
    elapsed = as_column(wall_clock) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def micros_to_wall_clock(micros: ColumnLike) -> Column:
    """Convert microseconds to a wall-clock time; the inverse of ``wall_clock_to_micros``."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + as_column(micros) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def time_bucket(micros: ColumnLike, width_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing ``micros``. Bucket 0 starts at the epoch."""
    micros = as_column(micros)
    return call_function(
        "div", micros - pmod(micros, lit(width_micros)), lit(width_micros)
    )


def floor_timestamp(instant: ColumnLike, width_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``width_micros`` in UTC."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(width_micros)))


def from_epoch(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    seconds = as_column(seconds)
    return timestamp_seconds(
        when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def to_instant(wall_clock: ColumnLike, utc_offset_min: ColumnLike) -> Column:
    """Convert a wall-clock time that is ``utc_offset_min`` minutes ahead of UTC to an instant."""
    offset_micros = as_column(utc_offset_min).cast("bigint") * MINUTE
    return timestamp_micros(wall_clock_to_micros(wall_clock) - offset_micros)


def local_date(instant: ColumnLike, utc_offset_min: ColumnLike) -> Column:
    """Return the date of an instant in a time zone ``utc_offset_min`` minutes ahead of UTC."""
    offset_micros = as_column(utc_offset_min).cast("bigint") * MINUTE
    return date_from_unix_date(
        time_bucket(unix_micros(instant) + offset_micros, DAY).cast("int")
    )


def utc_date(instant: ColumnLike) -> Column:
    """Return the UTC date of an instant."""
    return local_date(instant, lit(0))


def month_start(year: ColumnLike, month: ColumnLike) -> Column:
    """Return the first day of a month, or null unless the year has four digits and the month is 1-12."""
    is_valid = as_column(year).between(1000, 9999) & as_column(month).between(1, 12)
    return make_date(when(is_valid, as_column(year)), month, lit(1))
