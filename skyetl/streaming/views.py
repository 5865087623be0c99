"""Definitions of the live views that the speed layer can maintain incrementally."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from skyetl.cleaning.messages import LIVE_POSITIONS, LIVE_REPORTS
from skyetl.cleaning.zone import RawZone
from skyetl.functions.clock import HOUR, MINUTE
from skyetl.plans import traffic
from skyetl.sinks.spec import by_day, by_hour, derived_table_spec
from skyetl.streaming.incremental import ViewInput, LiveView, TimeRange

LOCATED_POSITIONS = replace(
    LIVE_POSITIONS,
    name="curated_located_positions",
    description="Live aircraft positions with their nearest airport",
    columns="""
        icao24 string, time_position timestamp, callsign string, longitude double, latitude double,
        baro_altitude double, on_ground boolean, airport_code string, airport_name string,
        distance_km double
    """,
    version=(*LIVE_POSITIONS.version, "batch_id"),
)

LOCATED_REPORTS = replace(
    LIVE_REPORTS,
    name="curated_located_reports",
    description="Live weather reports with their nearest airport",
    columns="""
        lat float, lon float, dt timestamp, visibility int, wind_speed float, weather_main string,
        airport_code string
    """,
    version=(*LIVE_REPORTS.version, "batch_id"),
)

REST_OF_HOUR = HOUR - 1

_AIRPORT_HOUR_KEY = ("airport_code", "window_start")
_MOVEMENT_SCHEMA = "icao24 string, movement_time timestamp, movement string, callsign string, airport_code string"


def _get_candidate_legs(zone: RawZone, span: TimeRange) -> DataFrame:
    """Return the timetable legs that could match a movement in the given time range."""
    if span is None:
        return zone.timetable
    earliest = timestamp_micros(lit(span[0] - traffic.MAX_LATE))
    latest = timestamp_micros(lit(span[1] + traffic.MAX_EARLY))
    departs_in_range, arrives_in_range = (
        col(name).between(earliest, latest)
        for name in ("scheduled_departure", "scheduled_arrival")
    )
    return zone.timetable.filter(departs_in_range | arrives_in_range)


AIRPORT_RISKS = LiveView(
    derived_table_spec(
        name="analytics_airport_risks",
        description="Weather risk per airport and hour",
        columns="""
            airport_code string, window_start timestamp, reports bigint, risk_level string,
            max_wind_speed float, min_visibility int
        """,
        partitioning=by_day("window_start"),
        key=_AIRPORT_HOUR_KEY,
    ),
    traffic.airport_risks,
    inputs=(ViewInput(LOCATED_REPORTS, ahead=REST_OF_HOUR),),
    per="airport_code",
)

POSITION_WEATHER = LiveView(
    derived_table_spec(
        name="analytics_position_weather",
        description="Aircraft positions paired with their airport's reports within 30 minutes",
        columns="""
            airport_code string, icao24 string, time_position timestamp, on_ground boolean,
            lat float, lon float, dt timestamp, wind_speed float, visibility int, weather_main string
        """,
        partitioning=by_hour("time_position"),
        key=("airport_code", *LOCATED_POSITIONS.key, *LOCATED_REPORTS.key),
    ),
    traffic.position_weather_pairs,
    inputs=(
        ViewInput(LOCATED_POSITIONS),
        ViewInput(
            LOCATED_REPORTS,
            traffic.WEATHER_JOIN_TOLERANCE,
            traffic.WEATHER_JOIN_TOLERANCE,
        ),
    ),
    per="airport_code",
)

AIRCRAFT_AT_RISK = LiveView(
    derived_table_spec(
        name="analytics_aircraft_at_risk",
        description="Aircraft per airport and hour by the weather risk that they met",
        columns="""
            airport_code string, window_start timestamp, aircraft bigint, high_risk bigint,
            medium_risk bigint, low_risk bigint, unknown_risk bigint
        """,
        partitioning=by_day("window_start"),
        key=_AIRPORT_HOUR_KEY,
    ),
    traffic.aircraft_at_risk,
    inputs=(
        ViewInput(LOCATED_POSITIONS, ahead=REST_OF_HOUR),
        ViewInput(LOCATED_REPORTS, back=traffic.MAX_REPORT_AGE, ahead=REST_OF_HOUR),
    ),
    per="airport_code",
)

MOVEMENTS = LiveView(
    derived_table_spec(
        name="analytics_movements",
        description="Observed takeoffs and landings",
        columns=_MOVEMENT_SCHEMA,
        partitioning=by_day("movement_time"),
        key=("icao24", "movement_time"),
    ),
    traffic.movements,
    inputs=(ViewInput(LOCATED_POSITIONS, back=traffic.MOVEMENT_GAP),),
    per="icao24",
)

DELAY_ESTIMATES = LiveView(
    derived_table_spec(
        name="analytics_delay_estimates",
        description="Takeoffs and landings with their scheduled leg and estimated delay",
        columns=f"{_MOVEMENT_SCHEMA}, leg_id bigint, scheduled_time timestamp, delay_seconds bigint",
        partitioning=by_day("movement_time"),
        key=("icao24", "movement_time"),
    ),
    traffic.delay_estimates,
    inputs=(ViewInput(MOVEMENTS),),
    per="icao24",
    lookup=_get_candidate_legs,
)

AIRPORT_KPI = LiveView(
    derived_table_spec(
        name="analytics_live_airport_kpi",
        description="Movements, estimated delay and weather risk per airport and hour",
        columns="""
            airport_code string, window_start timestamp, movements bigint, delayed_flights bigint,
            avg_delay_min double, risk_level string
        """,
        partitioning=by_day("window_start"),
        key=_AIRPORT_HOUR_KEY,
    ),
    traffic.airport_live_kpi,
    inputs=(ViewInput(DELAY_ESTIMATES, ahead=REST_OF_HOUR), ViewInput(AIRPORT_RISKS)),
    per="airport_code",
)

RECENT_DELAYS = LiveView(
    derived_table_spec(
        name="analytics_recent_delays",
        description="Estimated delay over sliding hours, per airport and overall",
        columns="""
            window_start timestamp, airport_code string, movements bigint, avg_delay_min double,
            max_delay_min double
        """,
        partitioning=by_day("window_start"),
        key=("window_start", "airport_code"),
    ),
    traffic.recent_delays,
    inputs=(ViewInput(DELAY_ESTIMATES, ahead=REST_OF_HOUR),),
    per=None,
)

# The status (open or lost) of a flight with no landing can change at any later time, and its weather risks are
# keyed by airport rather than aircraft. `traffic.flight_legs` adds both at read time.
FLIGHTS = LiveView(
    derived_table_spec(
        name="analytics_live_flights",
        description="Every observed takeoff with the landing that follows it",
        columns="""
            icao24 string, departed_at timestamp, callsign string, origin_airport string, dest_airport string,
            arrived_at timestamp, departure_delay_seconds bigint, arrival_delay_seconds bigint
        """,
        partitioning=by_day("departed_at"),
        key=("icao24", "departed_at"),
    ),
    traffic.takeoffs_with_landings,
    inputs=(ViewInput(DELAY_ESTIMATES, ahead=traffic.MAX_FLIGHT_DURATION),),
    per="icao24",
)
FLIGHT_LEG_VIEWS = (FLIGHTS, MOVEMENTS, AIRPORT_RISKS)

# Track length is unbounded, so tracks are stored as segments; `traffic.merge_track_segments` reassembles them.
TRACK_PIECES = LiveView(
    derived_table_spec(
        name="analytics_track_pieces",
        description="Each aircraft's path per half hour",
        columns="""
            icao24 string, piece_start timestamp, piece_end timestamp, start_lat double,
            start_lon double, end_lat double, end_lon double, positions bigint, distance_km double,
            max_altitude double
        """,
        partitioning=by_day("piece_start"),
        key=("icao24", "piece_start"),
    ),
    traffic.track_pieces,
    inputs=(ViewInput(LOCATED_POSITIONS, traffic.TRACK_GAP, traffic.TRACK_GAP),),
    per="icao24",
)


def weather_exposure(windows: traffic.EventTimeWindows) -> LiveView:
    """Define a view joining the aircraft near each airport to the weather risks reported there in the same window."""
    spec = derived_table_spec(
        name="analytics_weather_exposure",
        description="Aircraft near an airport with each weather risk reported there in the same window",
        columns="airport_code string, window_start timestamp, window_end timestamp, icao24 string, risk_level string",
        partitioning=by_day("window_start"),
        key=(*_AIRPORT_HOUR_KEY, "icao24", "risk_level"),
    )
    inputs = [
        ViewInput(source, ahead=windows.minutes * MINUTE - 1)
        for source in (LOCATED_POSITIONS, LOCATED_REPORTS)
    ]
    return LiveView(
        spec,
        partial(traffic.weather_exposure, windows=windows),
        tuple(inputs),
        per="airport_code",
    )


def traffic_windows(windows: traffic.EventTimeWindows) -> LiveView:
    """Define a view counting distinct airborne and on-ground aircraft per airport and window."""
    spec = derived_table_spec(
        name="analytics_traffic_windows",
        description="Distinct aircraft seen in the air and on the ground per airport and window",
        columns="airport_code string, window_start timestamp, window_end timestamp, airborne bigint, on_ground bigint",
        partitioning=by_day("window_start"),
        key=_AIRPORT_HOUR_KEY,
    )
    inputs = (ViewInput(LOCATED_POSITIONS, ahead=windows.minutes * MINUTE - 1),)
    return LiveView(
        spec,
        partial(traffic.traffic_windows, windows=windows),
        inputs,
        per="airport_code",
    )


WEATHER_EXPOSURE = weather_exposure(traffic.EventTimeWindows(30))
TRAFFIC_WINDOWS = traffic_windows(traffic.EventTimeWindows(60, slide_minutes=15))

LIVE_VIEWS = (
    AIRPORT_RISKS,
    POSITION_WEATHER,
    AIRCRAFT_AT_RISK,
    MOVEMENTS,
    DELAY_ESTIMATES,
    AIRPORT_KPI,
    RECENT_DELAYS,
    FLIGHTS,
    TRACK_PIECES,
    WEATHER_EXPOSURE,
    TRAFFIC_WINDOWS,
)
