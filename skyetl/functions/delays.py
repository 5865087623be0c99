"""Flight delay thresholds, causes, classifications and common aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    try_divide,
    when,
)

from skyetl.functions import ColumnLike, as_column, is_true, alias_columns
from skyetl.functions.parsing import minute_of_day

DELAY_THRESHOLD_MIN = 15
PLAUSIBLE_DELAY_RANGE_MIN = (-120, 2880)

# Maps each delay cause to the column that holds its delay in minutes.
CAUSE_COLUMNS = {
    "CARRIER": "carrier_delay",
    "WEATHER": "weather_delay",
    "NAS": "nas_delay",
    "SECURITY": "security_delay",
    "LATE_AIRCRAFT": "late_aircraft_delay",
}

_MINUTES_PER_DAY = 24 * 60
_TYPICAL_ELAPSED_MIN = 180


def is_delayed(
    minutes: ColumnLike = "arrival_delay_min", threshold: int = DELAY_THRESHOLD_MIN
) -> Column:
    """Check whether a delay is at least the threshold. A null delay returns null."""
    return as_column(minutes) >= threshold


def caused_by(cause: str) -> Column:
    """Check whether a sample flight's delay cause exactly matches ``cause``."""
    return col("delay_cause") == cause


def weather_delayed() -> Column:
    """Return 1 if a sample flight's arrival was delayed by weather, otherwise 0."""
    return is_true(is_delayed() & caused_by("WEATHER")).cast("int")


def severity(minutes: ColumnLike) -> Column:
    """Classify a delay as ON_TIME (< 15 minutes), MINOR (< 45), MODERATE (< 120) or SEVERE."""
    minutes = as_column(minutes)
    return (
        when(minutes < DELAY_THRESHOLD_MIN, "ON_TIME")
        .when(minutes < 45, "MINOR")
        .when(minutes < 120, "MODERATE")
        .when(minutes.isNotNull(), "SEVERE")
    )


def time_band(wall_clock: ColumnLike) -> Column:
    """Bucket a time into six-hour bands, from night (0-5 h) to evening (18-23 h), or unknown if null."""
    hour = F.hour(wall_clock)
    return (
        when(hour < 6, "night")
        .when(hour < 12, "morning")
        .when(hour < 18, "afternoon")
        .when(hour < 24, "evening")
        .otherwise("unknown")
    )


def clock_delay(scheduled: ColumnLike, actual: ColumnLike) -> Column:
    """Return the delay in minutes between two ``HH:mm`` times, wrapped at midnight to within +/-12 hours."""
    minutes = minute_of_day(actual) - minute_of_day(scheduled)
    day_offset = (minutes < -_MINUTES_PER_DAY // 2).cast("int") - (
        minutes > _MINUTES_PER_DAY // 2
    ).cast("int")
    return minutes + day_offset * _MINUTES_PER_DAY


def arrival_day_offset(
    departure: ColumnLike, arrival: ColumnLike, elapsed_min: ColumnLike
) -> Column:
    """Infer the number of days between departure and arrival from their ``HH:mm`` times.

    The times may be in different time zones, so the offset that best matches the elapsed time
    is chosen. A null elapsed time defaults to three hours.
    """
    expected_arrival_min = minute_of_day(departure) + coalesce(
        elapsed_min, lit(_TYPICAL_ELAPSED_MIN)
    ).cast("bigint")
    return floor(
        (expected_arrival_min - minute_of_day(arrival)) / _MINUTES_PER_DAY + 0.5
    ).cast("int")


def partial_delay_aggregates(minutes: str = "arrival_delay_min") -> list[Column]:
    """Return additive delay aggregates for pre-aggregating flights before a join."""
    return alias_columns(
        flights=count("*"),
        delayed_flights=count_if(is_delayed(minutes)),
        delay_sum=F.sum(minutes),
        delay_count=count(minutes),
    )


def merge_delay_aggregates() -> list[Column]:
    """Return aggregates that roll up ``partial_delay_aggregates`` to a coarser grain."""
    return [
        F.sum(name).alias(name)
        for name in ("flights", "delayed_flights", "delay_sum", "delay_count")
    ]


def mean_delay_from_aggregates() -> Column:
    """Compute the mean delay from the ``partial_delay_aggregates`` columns."""
    return try_divide("delay_sum", "delay_count")
