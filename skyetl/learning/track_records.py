"""Point-in-time rolling delay features for each flight's origin, airline and route.

To avoid a self-join, each delay is added to a running sum when it becomes known and subtracted when
it leaves the window. A flight's features are the values of three such sums at a time before departure.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from skyetl.functions import is_true, alias_columns, all_not_null
from skyetl.functions.clock import DAY, HOUR, to_instant
from skyetl.functions.delays import PLAUSIBLE_DELAY_RANGE_MIN
from skyetl.operators.joins import lookup_join
from skyetl.operators.timeline import running_sums
from skyetl.runtime import materialize

LEAD_TIME = 2 * HOUR


class _DelayWindowSpec(NamedTuple):
    codes: tuple[str, ...]
    known_from: str
    delay: str
    period: int


_DELAY_WINDOWS = {
    "origin": _DelayWindowSpec(
        ("origin_airport",), "actual_departure", "departure_delay_min", 6 * HOUR
    ),
    "airline": _DelayWindowSpec(
        ("airline",), "actual_arrival", "arrival_delay_min", DAY
    ),
    "route": _DelayWindowSpec(
        ("origin_airport", "dest_airport"),
        "actual_arrival",
        "arrival_delay_min",
        30 * DAY,
    ),
}
_ENTITY_KEY = ["record", "codes"]


def _to_epoch_micros(local_time_col: str) -> Column:
    return unix_micros(to_instant(local_time_col, "utc_offset_min"))


def _window_membership(name: str, spec: _DelayWindowSpec) -> Column:
    """Return a struct of a flight's entity key, its delay, and the times it enters and leaves the window."""
    entry_time = when(
        col(spec.delay).between(*PLAUSIBLE_DELAY_RANGE_MIN),
        _to_epoch_micros(spec.known_from) + 1,
    )
    codes = when(all_not_null(*spec.codes), array(*spec.codes))
    return struct(
        *alias_columns(
            record=lit(name),
            codes=codes,
            delay=spec.delay,
            enters=entry_time,
            leaves=entry_time + spec.period,
        )
    )


def compute_recent_delay_stats(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the count and mean delay of other flights before ``known_at``, per scheduled flight from a known airport.

    The lookback windows cover six hours of origin departures, one day of airline arrivals and 30 days of route
    arrivals. Each window includes its start and excludes ``known_at``. Out-of-range delays are ignored.
    """
    utc_offsets = airports.select(
        col("airport_code").alias("origin_airport"), "utc_offset_min"
    )
    memberships = materialize(
        flights.join(utc_offsets, "origin_airport").select(
            "flight_id",
            (_to_epoch_micros("scheduled_departure") - LEAD_TIME).alias("at"),
            inline(
                array(
                    *[
                        _window_membership(name, spec)
                        for name, spec in _DELAY_WINDOWS.items()
                    ]
                )
            ),
        )
    )
    deltas = [
        struct(
            *alias_columns(
                at=time_col,
                flights=lit(sign),
                minutes=sign * coalesce("delay", lit(0)).cast("bigint"),
            )
        )
        for time_col, sign in (("enters", 1), ("leaves", -1), ("at", 0))
    ]
    timeline = memberships.select(*_ENTITY_KEY, inline(array(*deltas))).filter(
        all_not_null("codes", "at")
    )
    running_totals = running_sums(
        timeline, _ENTITY_KEY, "at", ["flights", "minutes"], DAY
    )

    in_own_window = is_true((col("enters") <= col("at")) & (col("at") < col("leaves")))
    other_count = coalesce(col("flights") - in_own_window.cast("int"), lit(0))
    avg_delay = try_divide(
        col("minutes") - when(in_own_window, col("delay")).otherwise(0), other_count
    )
    features = {
        f"{name}_{metric}": F.max(when(col("record") == name, value))
        for name in _DELAY_WINDOWS
        for metric, value in (("flights", other_count), ("avg_delay", avg_delay))
    }
    joined = lookup_join(
        memberships.filter(all_not_null("at")), running_totals, [*_ENTITY_KEY, "at"]
    )
    return joined.groupBy("flight_id", timestamp_micros("at").alias("known_at")).agg(
        *alias_columns(**features)
    )
