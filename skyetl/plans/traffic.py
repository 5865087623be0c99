"""Movements, delays and weather risk derived from aircraft positions and weather reports.

``positions`` and ``reports`` are deduplicated by key; most functions expect them to be enriched
with an ``airport_code``. These are plain batch functions. The speed layer applies them to the rows
affected by each micro-batch, which keeps streaming and batch results consistent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    trim,
    try_divide,
    unix_micros,
    when,
)

from skyetl.functions import ColumnLike, is_true, alias_columns, all_not_null
from skyetl.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_timestamp,
    time_bucket,
)
from skyetl.functions.delays import DELAY_THRESHOLD_MIN
from skyetl.functions.geo import distance_km, is_valid_coordinate
from skyetl.functions.weather import (
    HIGH_RISK,
    LOW_RISK,
    MEDIUM_RISK,
    report_risk,
    risk_level,
)
from skyetl.operators.joins import asof_join, interval_join, lookup_join
from skyetl.operators.spatial import Coordinates, with_nearest_site
from skyetl.operators.timeline import (
    assign_session_ids,
    with_preceding_max,
    with_previous,
)
from skyetl.operators.versions import latest_per_key, top_n_per_key
from skyetl.runtime import materialize

AIRPORT_RADIUS_KM = 10
MOVEMENT_GAP = 30 * MINUTE
TRACK_GAP = 30 * MINUTE
WEATHER_JOIN_TOLERANCE = 30 * MINUTE
MAX_REPORT_AGE = HOUR
MAX_EARLY = HOUR
MAX_LATE = 6 * HOUR
MAX_FLIGHT_DURATION = DAY

_PAIRED_POSITIONS_PER_TASK = 10_000
_AIRPORT_HOUR_KEY = ("airport_code", "window_start")


@dataclass(frozen=True)
class EventTimeWindows:
    """Event-time windows: tumbling by default, sliding if ``slide_minutes`` is set."""

    minutes: int
    slide_minutes: int | None = None

    def at_airports(
        self, events: DataFrame, time_column: str, *columns: ColumnLike
    ) -> DataFrame:
        """Return the distinct values of ``columns`` per airport and ``window``."""
        window = F.window(
            time_column,
            f"{self.minutes} minutes",
            f"{self.slide_minutes or self.minutes} minutes",
        )
        return (
            events.filter(all_not_null("airport_code"))
            .select("airport_code", window, *columns)
            .distinct()
        )


def _with_nearest_airport(
    df: DataFrame, coords: Coordinates, airports: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    airport_lookup = airports.select(
        "airport_code", *columns, *alias_columns(airport_lat="lat", airport_lon="lon")
    )
    return with_nearest_site(
        df, coords, airport_lookup, ("airport_lat", "airport_lon"), AIRPORT_RADIUS_KM
    )


def locate_positions(
    positions: DataFrame, airports: DataFrame, *columns: str
) -> DataFrame:
    """Add the code, distance and extra ``columns`` of the nearest airport within 10 km."""
    return _with_nearest_airport(
        positions, ("latitude", "longitude"), airports, columns
    )


def locate_reports(reports: DataFrame, airports: DataFrame, *columns: str) -> DataFrame:
    """Add the code, distance and extra ``columns`` of the nearest airport within 10 km."""
    return _with_nearest_airport(reports, ("lat", "lon"), airports, columns)


def _hour_window_start(time_column: str) -> Column:
    return floor_timestamp(time_column, HOUR).alias("window_start")


def is_late() -> Column:
    """Return whether a movement was at least 15 minutes behind schedule."""
    return is_true(col("delay_seconds") >= 60 * DELAY_THRESHOLD_MIN)


def latest_positions(positions: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest ``count`` positions per aircraft, ranked by ``recency`` (1 is the latest)."""
    return top_n_per_key(
        positions, ["icao24"], ["time_position"], count, "recency"
    ).select(
        "icao24",
        "recency",
        "time_position",
        "callsign",
        "longitude",
        "latitude",
        "baro_altitude",
        "on_ground",
        "velocity",
    )


def airport_risks(reports: DataFrame) -> DataFrame:
    """Return the highest weather risk per airport and UTC hour."""
    return (
        reports.filter(all_not_null("airport_code"))
        .groupBy("airport_code", _hour_window_start("dt"))
        .agg(
            *alias_columns(
                reports=F.count("*"),
                risk_level=risk_level(F.max(report_risk())),
                max_wind_speed=F.max("wind_speed"),
                min_visibility=F.min("visibility"),
            )
        )
    )


def position_weather_pairs(positions: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each position to every report from its airport up to 30 minutes before or after it."""
    position_columns = ("airport_code", "icao24", "time_position", "on_ground")
    report_columns = ("lat", "lon", "dt", "wind_speed", "visibility", "weather_main")
    return interval_join(
        positions.select(*position_columns),
        reports.select("airport_code", *report_columns),
        on=["airport_code"],
        time=unix_micros("time_position"),
        start=unix_micros("dt") - WEATHER_JOIN_TOLERANCE,
        end=unix_micros("dt") + WEATHER_JOIN_TOLERANCE,
        slot_width=WEATHER_JOIN_TOLERANCE,
        points_per_task=_PAIRED_POSITIONS_PER_TASK,
    )


def aircraft_at_risk(positions: DataFrame, reports: DataFrame) -> DataFrame:
    """Count aircraft per airport and hour, by the highest risk reported as of any of their positions."""
    positions_with_risk = asof_join(
        positions.filter(all_not_null("airport_code")),
        reports.groupBy("airport_code", "dt").agg(F.max(report_risk()).alias("risk")),
        on=["airport_code"],
        left_time=unix_micros("time_position"),
        right_time=unix_micros("dt"),
        back=MAX_REPORT_AGE,
    )
    risk = col("risk")
    return (
        positions_with_risk.groupBy(
            "airport_code", _hour_window_start("time_position"), "icao24"
        )
        .agg(F.max(risk).alias("risk"))
        .groupBy(*_AIRPORT_HOUR_KEY)
        .agg(
            *alias_columns(
                aircraft=F.count("*"),
                high_risk=count_if(risk == HIGH_RISK),
                medium_risk=count_if(risk == MEDIUM_RISK),
                low_risk=count_if(risk == LOW_RISK),
                unknown_risk=count_if(risk.isNull()),
            )
        )
    )


def weather_exposure(
    positions: DataFrame, reports: DataFrame, windows: EventTimeWindows
) -> DataFrame:
    """Join each aircraft near an airport to every risk level reported there in the same window."""
    join_key = ["airport_code", "window"]
    risks = windows.at_airports(
        reports, "dt", risk_level(report_risk()).alias("risk_level")
    )
    levels = risks.groupBy(*join_key).agg(collect_list("risk_level").alias("levels"))
    joined = lookup_join(
        windows.at_airports(positions, "time_position", "icao24"), levels, join_key
    )
    return joined.select(
        "airport_code",
        *_window_bounds(),
        "icao24",
        explode("levels").alias("risk_level"),
    )


def traffic_windows(positions: DataFrame, windows: EventTimeWindows) -> DataFrame:
    """Count distinct airborne and on-ground aircraft per airport and window.

    An aircraft that lands or takes off within a window is included in both counts.
    """
    on_ground = col("on_ground")
    return (
        windows.at_airports(
            positions.filter(on_ground.isNotNull()),
            "time_position",
            "icao24",
            on_ground,
        )
        .groupBy("airport_code", *_window_bounds())
        .agg(
            *alias_columns(airborne=count_if(~on_ground), on_ground=count_if(on_ground))
        )
    )


def _window_bounds() -> list[Column]:
    return alias_columns(window_start="window.start", window_end="window.end")


def movements(positions: DataFrame) -> DataFrame:
    """Detect takeoffs and landings as ``on_ground`` changes between positions up to 30 minutes apart.

    The airport comes from whichever of the two positions is on the ground.
    """
    on_ground = col("on_ground")
    lagged = with_previous(
        positions.filter(all_not_null("on_ground")),
        key=["icao24"],
        time=unix_micros("time_position"),
        columns=["on_ground", "airport_code"],
        within=MOVEMENT_GAP,
    )
    return lagged.filter(on_ground != col("previous.on_ground")).select(
        "icao24",
        *alias_columns(
            movement_time="time_position",
            movement=when(on_ground, "landing").otherwise("takeoff"),
            callsign=nullif(trim("callsign"), lit("")),
            airport_code=when(on_ground, col("airport_code")).otherwise(
                col("previous.airport_code")
            ),
        ),
    )


def delay_estimates(movement_events: DataFrame, timetable: DataFrame) -> DataFrame:
    """Match each movement to the closest scheduled leg for its callsign and airport, and add its delay in seconds.

    A movement may be up to one hour early or six hours late. Ties are broken by the lowest ``leg_id``.
    """
    join_key = ["callsign", "movement", "airport_code"]
    leg_events = [
        struct(
            *alias_columns(
                movement=lit(movement),
                airport_code=airport_column,
                scheduled_time=time_column,
            )
        )
        for movement, airport_column, time_column in (
            ("takeoff", "origin_airport", "scheduled_departure"),
            ("landing", "dest_airport", "scheduled_arrival"),
        )
    ]
    scheduled_events = (
        timetable.select("callsign", "leg_id", inline(array(*leg_events)))
        .groupBy(*join_key, "scheduled_time")
        .agg(F.min("leg_id").alias("leg_id"))
        .select(*join_key, "leg_id", "scheduled_time")
    )
    actual = unix_micros("movement_time")
    scheduled = unix_micros("scheduled_time")
    return asof_join(
        movement_events,
        scheduled_events,
        join_key,
        actual,
        scheduled,
        back=MAX_LATE,
        ahead=MAX_EARLY,
    ).select(
        *movement_events.columns,
        "leg_id",
        "scheduled_time",
        ((actual - scheduled) / SECOND).cast("bigint").alias("delay_seconds"),
    )


def airport_live_kpi(estimates: DataFrame, risks: DataFrame) -> DataFrame:
    """Aggregate ``delay_estimates`` per airport and UTC hour, and full outer join with ``airport_risks``."""
    traffic = (
        estimates.filter(all_not_null("airport_code"))
        .groupBy("airport_code", _hour_window_start("movement_time"))
        .agg(
            *alias_columns(
                movements=F.count("*"),
                delayed_flights=count_if(is_late()),
                avg_delay_min=avg("delay_seconds") / 60,
            )
        )
    )
    risks = risks.select(*_AIRPORT_HOUR_KEY, "risk_level")
    return traffic.join(risks, list(_AIRPORT_HOUR_KEY), "full").fillna(
        0, ["movements", "delayed_flights"]
    )


def recent_delays(estimates: DataFrame) -> DataFrame:
    """Aggregate estimated delays over 60-minute windows sliding every 15 minutes.

    Each window has one row per airport and an overall row with a null ``airport_code``.
    """
    return (
        estimates.filter(all_not_null("delay_seconds"))
        .withColumn(
            "window_start", F.window("movement_time", "60 minutes", "15 minutes").start
        )
        .groupingSets(
            [["window_start", "airport_code"], ["window_start"]],
            "window_start",
            "airport_code",
        )
        .agg(
            *alias_columns(
                movements=F.count("*"),
                avg_delay_min=avg("delay_seconds") / 60,
                max_delay_min=F.max("delay_seconds") / 60,
            )
        )
    )


def takeoffs_with_landings(estimates: DataFrame) -> DataFrame:
    """Return every takeoff, with the aircraft's next movement if it is a landing within a day."""
    reversed_time = -unix_micros("movement_time")
    movement_columns = ["movement", "movement_time", "airport_code", "delay_seconds"]
    landing = when(col("previous.movement") == "landing", col("previous"))
    return (
        with_previous(
            estimates,
            ["icao24"],
            reversed_time,
            movement_columns,
            within=MAX_FLIGHT_DURATION,
        )
        .filter(col("movement") == "takeoff")
        .select(
            *alias_columns(
                icao24="icao24",
                departed_at="movement_time",
                callsign="callsign",
                origin_airport="airport_code",
                dest_airport=landing["airport_code"],
                arrived_at=landing["movement_time"],
                departure_delay_seconds="delay_seconds",
                arrival_delay_seconds=landing["delay_seconds"],
            )
        )
    )


def flight_legs(
    flights: DataFrame, movement_events: DataFrame, risks: DataFrame
) -> DataFrame:
    """Enrich ``takeoffs_with_landings`` with a ``status`` and the origin and destination ``airport_risks``.

    A flight that has not ``arrived`` is ``open`` while its takeoff is the aircraft's latest movement,
    and ``lost`` once there is a later one.
    """
    last_seen = movement_events.groupBy("icao24").agg(
        F.max("movement_time").alias("last_seen")
    )
    legs = lookup_join(flights, last_seen, ["icao24"])
    for prefix, time_column in (("origin", "departed_at"), ("dest", "arrived_at")):
        risk_lookup = risks.select(*_AIRPORT_HOUR_KEY, "risk_level").toDF(
            f"{prefix}_airport", "hour", f"{prefix}_risk"
        )
        legs = legs.withColumn("hour", floor_timestamp(time_column, HOUR)).join(
            risk_lookup, [f"{prefix}_airport", "hour"], "left"
        )
    status = when(all_not_null("arrived_at"), "arrived").when(
        col("last_seen") > col("departed_at"), "lost"
    )
    id_columns = flights.columns[:3]
    detail_columns = flights.columns[3:]
    return legs.select(
        *id_columns,
        status.otherwise("open").alias("status"),
        *detail_columns,
        "origin_risk",
        "dest_risk",
    )


def knock_on_chains(positions: DataFrame, timetable: DataFrame) -> DataFrame:
    """Find chains of two or more consecutive late takeoffs by the same aircraft.

    Each chain is keyed by the last preceding takeoff that was not late.
    """
    takeoffs = delay_estimates(movements(positions), timetable).filter(
        col("movement") == "takeoff"
    )
    time = unix_micros("movement_time")
    takeoffs = materialize(
        takeoffs.withColumns({"at": time, "break_at": when(~is_late(), time)})
    )
    first_delay = min_by("delay_seconds", "at")
    return (
        with_preceding_max(takeoffs, ["icao24"], "at", "break_at", [DAY], "chain")
        .filter(is_late())
        .groupBy("icao24", "chain")
        .agg(
            *alias_columns(
                chain_start=F.min("movement_time"),
                chain_end=F.max("movement_time"),
                first_airport=min_by("airport_code", "at"),
                last_airport=max_by("airport_code", "at"),
                legs=F.count("*"),
                first_delay_seconds=first_delay,
                knock_on_seconds=F.sum("delay_seconds") - first_delay,
            )
        )
        .filter(col("legs") >= 2)
        .drop("chain")
    )


def track_pieces(positions: DataFrame) -> DataFrame:
    """Aggregate positions into track segments per aircraft and 30-minute bucket.

    The bucket width equals ``TRACK_GAP``, so a segment never spans two tracks.
    """
    time_column = "time_position"
    bucketed = positions.filter(
        is_valid_coordinate("latitude", "longitude")
    ).withColumn("slot", time_bucket(unix_micros(time_column), TRACK_GAP))
    window = Window.partitionBy("icao24", "slot").orderBy(time_column)
    step_km = distance_km(
        lag("latitude").over(window),
        lag("longitude").over(window),
        "latitude",
        "longitude",
    )
    return (
        bucketed.withColumn("step_km", step_km)
        .groupBy("icao24", "slot")
        .agg(
            *alias_columns(
                piece_start=F.min(time_column),
                piece_end=F.max(time_column),
                start_lat=min_by("latitude", time_column),
                start_lon=min_by("longitude", time_column),
                end_lat=max_by("latitude", time_column),
                end_lon=max_by("longitude", time_column),
                positions=F.count("*"),
                distance_km=coalesce(F.sum("step_km"), lit(0.0)),
                max_altitude=F.max("baro_altitude"),
            )
        )
        .drop("slot")
    )


def merge_track_segments(segments: DataFrame) -> DataFrame:
    """Merge segments from ``track_pieces`` that are less than 30 minutes apart into tracks."""
    start = unix_micros("piece_start")
    end = unix_micros("piece_end")
    window = Window.partitionBy("icao24", "session").orderBy("piece_start")
    gap_km = distance_km(
        lag("end_lat").over(window),
        lag("end_lon").over(window),
        "start_lat",
        "start_lon",
    )
    return (
        assign_session_ids(segments, ["icao24"], start, end, max_gap=TRACK_GAP - 1)
        .withColumn("hop_km", coalesce(gap_km, lit(0.0)))
        .groupBy("icao24", "session")
        .agg(
            *alias_columns(
                track_start=F.min("piece_start"),
                track_end=F.max("piece_end"),
                positions=F.sum("positions"),
                distance_km=F.sum(col("distance_km") + col("hop_km")),
                max_altitude=F.max("max_altitude"),
            )
        )
        .drop("session")
    )


def airport_dashboard(
    facts: DataFrame, positions: DataFrame, reports: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return historical delays, current risk and on-ground aircraft count for each airport with monthly facts.

    ``positions`` and ``reports`` do not need an ``airport_code``; it is looked up only for the latest
    record per aircraft and per location.
    """
    history = facts.groupBy(col("airport").alias("airport_code")).agg(
        *alias_columns(
            delay_rate=try_divide(F.sum("arr_del15"), F.sum("arr_flights")),
            weather_share=try_divide(F.sum("weather_delay"), F.sum("arr_delay")),
        )
    )
    weather = (
        locate_reports(latest_per_key(reports, ["lat", "lon"], ["dt"]), airports)
        .groupBy("airport_code")
        .agg(F.max(struct("dt", report_risk().alias("risk"))).alias("now"))
        .select(
            "airport_code",
            *alias_columns(weather_at="now.dt", risk_level=risk_level("now.risk")),
        )
    )
    on_ground = latest_per_key(positions, ["icao24"], ["time_position"]).filter(
        "on_ground"
    )
    ground_counts = (
        locate_positions(on_ground, airports)
        .groupBy("airport_code")
        .agg(*alias_columns(aircraft_on_ground=F.count("*")))
    )
    return (
        airports.select("airport_code", "airport_name")
        .join(history, "airport_code")
        .join(weather, "airport_code", "left")
        .join(ground_counts, "airport_code", "left")
        .fillna(0, ["aircraft_on_ground"])
    )
