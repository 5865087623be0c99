"""Hourly station observations: airport mapping, aggregations and joins with departures.

``observations`` has one row per station and timestamp. ``links`` maps each airport to its ``station``.
Station and flight timestamps are both local wall-clock times and are compared without conversion.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    month,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from skyetl.cleaning.stations import STATION_HISTORY, parse_valid_reports
from skyetl.cleaning.zone import RawZone
from skyetl.functions import alias_columns, all_not_null
from skyetl.functions.clock import (
    HOUR,
    MINUTE,
    time_bucket,
    micros_to_wall_clock,
    wall_clock_to_micros,
)
from skyetl.functions.delays import (
    caused_by,
    partial_delay_aggregates,
    mean_delay_from_aggregates,
    merge_delay_aggregates,
)
from skyetl.functions.geo import is_valid_coordinate
from skyetl.functions.weather import (
    MS_PER_KNOT,
    PLAUSIBLE_RANGES,
    POOR_VISIBILITY_KM,
    STRONG_WIND_MS,
    WEATHER_TYPE_CODES,
    visibility_band,
)
from skyetl.operators.joins import asof_join, interval_join
from skyetl.operators.spatial import join_within_distance
from skyetl.operators.statistics import approx_percentiles
from skyetl.operators.timeline import assign_session_ids, with_previous
from skyetl.operators.versions import latest_per_key
from skyetl.runtime import materialize

STATION_RADIUS_KM = 50
MAX_OBSERVATION_AGE = 3 * HOUR
EPISODE_GAP = 2 * HOUR
RECOVERY_TIME = 3 * HOUR
MAX_INTERPOLATION_HOURS = 6

# Maps each hourly series measure to its source column and that column's plausible range.
_SERIES_MEASURES = {
    "temperature_c": ("temp_ambiente", (-60, 60)),
    "wind_speed_ms": ("velocidad_viento", (0, 77)),
    "visibility_km": ("visibilidad", (0, 100)),
}
_ROUNDING_TOLERANCE = 1e-6

_READING_COLUMNS = (
    "temp_ambiente",
    "precipitacion",
    "visibilidad",
    "velocidad_viento",
    "tipo_condicion_climatica",
)
_BAD_WEATHER_TYPES = [
    WEATHER_TYPE_CODES[abbreviation] for abbreviation in ("SN", "FG", "TS")
]


def latest_observations(reports: DataFrame) -> DataFrame:
    """Return each station's latest observation and its lag in minutes behind the latest overall.

    ``reports`` must have keys but need not be deduplicated: one ordering covers both time and version.
    """
    latest = latest_per_key(reports, ["estacion_m"], ["fecha_medicion", "seq_no"])
    latest = materialize(
        latest.select(
            "estacion_m", "fecha_medicion", "nombre_estacion_m", *_READING_COLUMNS
        )
    )
    time = wall_clock_to_micros("fecha_medicion")
    return latest.withColumn(
        "minutes_behind",
        time_bucket(latest.select(F.max(time)).scalar() - time, MINUTE),
    )


def summarise_station_years(raw_reports: DataFrame) -> DataFrame:
    """Summarise record counts, temperatures and gusts per station and year to sanity-check ingested data."""
    grouped = parse_valid_reports(raw_reports).groupBy(
        *alias_columns(station="estacion_m", year=year("fecha_medicion"))
    )
    return grouped.agg(
        *alias_columns(
            records=count("*"),
            temp_values=count("temp_ambiente"),
            avg_temp=avg("temp_ambiente"),
            gust_values=count("velocidad_rafaga_viento"),
            max_gust=F.max("velocidad_rafaga_viento"),
        )
    )


def nearest_stations(airports: DataFrame, observations: DataFrame) -> DataFrame:
    """Return every airport with its nearest ``station`` within 50 km, or nulls if there is none.

    Each station is located at its latest valid coordinates.
    """
    located = observations.filter(is_valid_coordinate("lat", "lon"))
    stations = latest_per_key(located, ["estacion_m"], ["fecha_medicion"]).select(
        *alias_columns(station="estacion_m", station_lat="lat", station_lon="lon")
    )
    airport_coords = airports.select("airport_code", "lat", "lon")
    nearest = (
        join_within_distance(
            stations,
            ("station_lat", "station_lon"),
            airport_coords,
            ("lat", "lon"),
            STATION_RADIUS_KM,
        )
        .groupBy("airport_code")
        .agg(F.min(struct("distance_km", "station")).alias("nearest"))
    )
    joined = airport_coords.join(nearest, "airport_code", "left")
    return joined.select("airport_code", "nearest.station", "nearest.distance_km")


def prepare_observations_and_links(zone: RawZone) -> tuple[DataFrame, DataFrame]:
    """Return materialized ``observations`` and ``links`` for the airport reports below.

    The links are derived from the observations, so observations that are not already loaded are materialized
    first to avoid cleaning the raw reports twice. Materializing the links gives the join planner their true size.
    """
    cleaned = zone.observations.select(
        "estacion_m", "fecha_medicion", "lat", "lon", "thunder", *_READING_COLUMNS
    )
    cleaned = cleaned if zone.loaded(STATION_HISTORY) else materialize(cleaned)
    return cleaned, materialize(
        nearest_stations(zone.airports, cleaned).filter(all_not_null("station"))
    )


def prepare_departure_observations(zone: RawZone) -> tuple[DataFrame, DataFrame]:
    """Like ``prepare_observations_and_links``, but prune a loaded table to the months the zone's departures need."""
    observations, links = prepare_observations_and_links(zone)
    if table := zone.loaded(STATION_HISTORY):
        departure = col("scheduled_departure")
        bounds = array(
            departure - lit(timedelta(microseconds=MAX_OBSERVATION_AGE)), departure
        )
        observations = table.read(
            table.partitions_of(
                zone.flights.select(explode(bounds).alias("fecha_medicion"))
            )
        )
    return observations, links


def hourly_series(observations: DataFrame) -> DataFrame:
    """Average the plausible temperature, wind and visibility readings per station and wall-clock hour.

    Each measure is linearly interpolated between values at most six hours apart, including for hours
    without ``observations``. ``filled_values`` counts the interpolated measures in each row.
    """
    means = {
        name: avg(when(col(column).between(*bounds), col(column)))
        for name, (column, bounds) in _SERIES_MEASURES.items()
    }
    key = ["estacion_m", "hour"]
    hour = col("hour")
    value = col("value")
    hourly = observations.withColumn(
        "hour", time_bucket(wall_clock_to_micros("fecha_medicion"), HOUR)
    ).groupBy(*key)
    hourly = materialize(hourly.agg(*alias_columns(observations=count("*"), **means)))

    measured = hourly.unpivot(key, list(means), "measure", "value").filter(
        all_not_null("value")
    )
    lagged = with_previous(
        measured,
        ["estacion_m", "measure"],
        hour,
        ["hour", "value"],
        within=MAX_INTERPOLATION_HOURS,
    )
    prev_hour = col("previous.hour")
    prev_value = col("previous.value")
    interpolated = prev_value + (value - prev_value) * (col("gap") - prev_hour) / (
        hour - prev_hour
    )
    filled = (
        lagged.filter(hour - prev_hour > 1)
        .withColumn("gap", explode(sequence(prev_hour + 1, hour - 1)))
        .withColumns(
            {name: when(col("measure") == name, interpolated) for name in means}
        )
        .select("estacion_m", col("gap").alias("hour"), *means)
    )
    values = {
        name: when(F.abs(F.max(name)) <= _ROUNDING_TOLERANCE, 0.0).otherwise(
            F.max(name)
        )
        for name in means
    }
    filled_count = count_if(col("observations").isNull()).cast("int")
    return (
        hourly.unionByName(filled, allowMissingColumns=True)
        .groupBy("estacion_m", micros_to_wall_clock(hour * HOUR).alias("hour_start"))
        .agg(
            *alias_columns(
                observations=coalesce(F.sum("observations"), lit(0)),
                **values,
                filled_values=filled_count,
            )
        )
    )


def airport_daily_weather(observations: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate each airport's station observations by day, in the units of the daily weather file.

    Each precipitation reading covers the preceding hour, so only the maximum per clock hour
    counts towards the daily total.
    """
    temperature = col("temp_ambiente")
    measures = {
        "temperature_c": when(
            temperature.between(*PLAUSIBLE_RANGES["temperature_c"]), temperature
        ),
        "wind_speed_kt": col("velocidad_viento") / MS_PER_KNOT,
        "visibility_km": col("visibilidad"),
    }
    hourly = observations.groupBy(
        *alias_columns(
            station="estacion_m",
            date=col("fecha_medicion").cast("date"),
            hour=F.hour("fecha_medicion"),
        )
    ).agg(
        *alias_columns(
            observations=count("*"),
            precip_mm=F.max("precipitacion"),
            thunder=bool_or("thunder"),
        ),
        *[F.sum(value).alias(f"{name}_sum") for name, value in measures.items()],
        *[count(value).alias(f"{name}_count") for name, value in measures.items()],
    )
    daily = hourly.groupBy("station", "date").agg(
        F.sum("observations").alias("observations"),
        *[
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in measures
        ],
        *alias_columns(
            precip_mm=F.sum("precip_mm"), storm_flag=bool_or("thunder").cast("int")
        ),
    )
    return (
        links.select("airport_code", "station").join(daily, "station").drop("station")
    )


def _with_station(departures: DataFrame, links: DataFrame) -> DataFrame:
    return departures.join(
        links.select(*alias_columns(origin_airport="airport_code"), "station"),
        "origin_airport",
        "left",
    )


def with_departure_weather(
    departures: DataFrame, observations: DataFrame, links: DataFrame
) -> DataFrame:
    """Add the latest observation as of ``scheduled_departure``, if it is at most three hours old."""
    readings = observations.select(
        *alias_columns(station="estacion_m", observed_at="fecha_medicion"),
        *_READING_COLUMNS,
    )
    return asof_join(
        _with_station(departures, links),
        readings.join(links, "station", "left_semi"),
        on=["station"],
        left_time=wall_clock_to_micros("scheduled_departure"),
        right_time=wall_clock_to_micros("observed_at"),
        back=MAX_OBSERVATION_AGE,
    )


def departure_weather(
    flights: DataFrame, observations: DataFrame, links: DataFrame
) -> DataFrame:
    """Return every flight with the weather at its origin as of its scheduled departure."""
    return with_departure_weather(flights, observations, links).select(
        "flight_id",
        "origin_airport",
        "scheduled_departure",
        "station",
        "observed_at",
        *_READING_COLUMNS,
    )


def _aggregate_departure_slots(flights: DataFrame) -> DataFrame:
    """Pre-aggregate departure delays by airport and scheduled time, since those flights share the same weather."""
    return flights.groupBy("origin_airport", "scheduled_departure").agg(
        *partial_delay_aggregates("departure_delay_min"),
        count_if(caused_by("WEATHER")).alias("weather_caused"),
    )


def delay_by_hourly_weather(
    flights: DataFrame, observations: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate departure delays by the weather type and visibility as of scheduled departure."""
    return (
        with_departure_weather(_aggregate_departure_slots(flights), observations, links)
        .filter(all_not_null("observed_at"))
        .groupBy(
            "tipo_condicion_climatica",
            visibility_band("visibilidad").alias("visibility_band"),
        )
        .agg(*merge_delay_aggregates(), F.sum("weather_caused").alias("weather_caused"))
        .select(
            "tipo_condicion_climatica",
            "visibility_band",
            "flights",
            *alias_columns(
                delayed_departures="delayed_flights",
                weather_caused="weather_caused",
                avg_departure_delay=mean_delay_from_aggregates(),
            ),
        )
    )


def is_bad_weather() -> Column:
    """Return whether an observation reports snow, fog, thunder, strong wind or poor visibility."""
    return (
        col("tipo_condicion_climatica").isin(_BAD_WEATHER_TYPES)
        | (col("velocidad_viento") >= STRONG_WIND_MS)
        | (col("visibilidad") < lit(POOR_VISIBILITY_KM).cast("float"))
    )


def bad_weather_episodes(observations: DataFrame) -> DataFrame:
    """Sessionize each station's bad-weather observations into episodes, splitting on gaps over two hours."""
    segments = (
        observations.filter(is_bad_weather())
        .groupBy(
            "estacion_m",
            time_bucket(wall_clock_to_micros("fecha_medicion"), EPISODE_GAP),
        )
        .agg(
            *alias_columns(
                started_at=F.min("fecha_medicion"),
                ended_at=F.max("fecha_medicion"),
                observations=count("*"),
                min_visibility=F.min("visibilidad"),
                max_wind=F.max("velocidad_viento"),
            )
        )
    )
    return (
        assign_session_ids(
            segments,
            ["estacion_m"],
            wall_clock_to_micros("started_at"),
            wall_clock_to_micros("ended_at"),
            EPISODE_GAP,
        )
        .groupBy("estacion_m", "session")
        .agg(
            *alias_columns(
                started_at=F.min("started_at"),
                ended_at=F.max("ended_at"),
                observations=F.sum("observations"),
                min_visibility=F.min("min_visibility"),
                max_wind=F.max("max_wind"),
            )
        )
        .drop("session")
    )


def episode_flight_impact(
    flights: DataFrame, episodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate departure delays during each episode at an airport's station and in the three hours after it."""
    matched = interval_join(
        _with_station(_aggregate_departure_slots(flights), links),
        episodes.select(*alias_columns(station="estacion_m"), "started_at", "ended_at"),
        on=["station"],
        time=wall_clock_to_micros("scheduled_departure"),
        start=wall_clock_to_micros("started_at"),
        end=wall_clock_to_micros("ended_at") + RECOVERY_TIME,
        slot_width=2 * RECOVERY_TIME,
    )
    phase = when(col("scheduled_departure") <= col("ended_at"), "during").otherwise(
        "recovery"
    )
    key = ("airport_code", "started_at", "ended_at", "phase")
    return (
        matched.withColumns({"airport_code": col("origin_airport"), "phase": phase})
        .groupBy(*key)
        .agg(*merge_delay_aggregates())
        .select(
            *key,
            "flights",
            *alias_columns(
                delayed_departures="delayed_flights",
                avg_departure_delay=mean_delay_from_aggregates(),
            ),
        )
    )


def station_climate(observations: DataFrame) -> DataFrame:
    """Compute approximate percentiles of temperature, wind and visibility per station and calendar month."""
    variables = ["temp_ambiente", "velocidad_viento", "visibilidad"]
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    summaries = [
        struct(
            count(name).alias("readings"), *approx_percentiles(col(name), percentiles)
        ).alias(name)
        for name in variables
    ]
    return (
        observations.groupBy("estacion_m", month("fecha_medicion").alias("month"))
        .agg(*summaries)
        .unpivot(["estacion_m", "month"], variables, "variable", "summary")
        .select("estacion_m", "month", "variable", "summary.*")
        .filter(col("readings") > 0)
    )
