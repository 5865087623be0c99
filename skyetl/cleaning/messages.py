"""Decoders for the two live topics, shared by batch and streaming jobs.

A decoder emits at least one event per message and sets its ``outcome`` to ``accepted`` or a
rejection reason. An event is accepted if and only if its key is complete. Every event also has
``message_bytes`` and ``message_accepted``, which is true if any event in its message was accepted.
Column expressions are cached because a stream calls the decoders in every micro-batch.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode_outer,
    get,
    lit,
    octet_length,
    posexplode_outer,
    size,
    to_json,
    transform,
    unix_millis,
    when,
    zip_with,
)

from skyetl.functions import ColumnLike, first_matching_label, is_true, alias_columns
from skyetl.functions.clock import from_epoch
from skyetl.functions.documents import (
    parse_json_object,
    get_json_string,
    get_string_or_integer_text,
    parse_array_lenient,
)
from skyetl.functions.parsing import finite_number, truth_value, whole_number
from skyetl.operators.versions import latest_per_key
from skyetl.runtime import repartition_across_cores
from skyetl.schema import parse_column_types
from skyetl.sinks.spec import TableSpec, by_hour

ACCEPTED = "accepted"

LIVE_POSITIONS = TableSpec(
    name="flights_rt",
    description="Live aircraft positions, newest first per aircraft",
    columns="""
        icao24 string, time_position timestamp, callsign string, origin_country string,
        longitude double, latitude double, baro_altitude double, on_ground boolean,
        velocity double, true_track double, geo_altitude double
    """,
    partitioning=by_hour("time_position"),
    key=("icao24", "time_position"),
    version=("log_order", "msg_offset", "event_index"),
    newest_first="time_position",
    deltas=True,
)

LIVE_REPORTS = TableSpec(
    name="weather_rt",
    description="Live weather reports, newest first per place",
    columns="""
        lat float, lon float, dt timestamp, temp float, humidity int, clouds int, visibility int,
        wind_speed float, wind_deg int, wind_gust float, rain_1h float, snow_1h float,
        weather_main string, weather_description string
    """,
    partitioning=by_hour("dt"),
    key=("lat", "lon", "dt"),
    version=("log_order", "msg_offset"),
    newest_first="dt",
    deltas=True,
)

# Index of each stored field within a state vector.
_VECTOR_FIELD_INDEXES = {
    "icao24": 0,
    "callsign": 1,
    "origin_country": 2,
    "time_position": 3,
    "longitude": 5,
    "latitude": 6,
    "baro_altitude": 7,
    "on_ground": 8,
    "velocity": 9,
    "true_track": 10,
    "geo_altitude": 13,
}

_ENTRY_PARSERS = {
    "string": lambda text: text,
    "double": finite_number,
    "boolean": truth_value,
    "timestamp": lambda text: from_epoch(whole_number(text, "bigint")),
}

# Schema of the stored weather message fields. The ``weather`` array may contain elements of any type.
_WEATHER_MESSAGE_SCHEMA = """
    coord: struct<lat: float, lon: float>,
    dt: bigint,
    main: struct<temp: float, humidity: int>,
    clouds: struct<all: int>,
    visibility: int,
    wind: struct<speed: float, deg: int, gust: float>,
    rain: struct<`1h`: float>,
    snow: struct<`1h`: float>,
    weather: variant
"""


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so Spark does not inline it into every downstream filter."""
    return explode_outer(array(expr))


def with_parsed_json(messages: DataFrame, schema: str) -> DataFrame:
    """Parse ``value`` into a ``document`` struct with the given schema; null unless ``value`` is a JSON object."""
    return repartition_across_cores(messages, "msg_offset").withColumn(
        "document", _evaluate_once(parse_json_object("value", schema))
    )


def _with_log_order(messages: DataFrame) -> DataFrame:
    """Add ``log_order``, a sort key that takes precedence over the message offset.

    Offsets are not comparable across topic partitions, so a partitioned topic is ordered by receive
    time, with the higher partition counting as later within the same millisecond. An unpartitioned
    topic is ordered by offset alone.
    """
    partition = (
        col("topic_partition") if "topic_partition" in messages.columns else lit(None)
    )
    return messages.withColumn(
        "log_order", coalesce(unix_millis("received_at") * 2**20 + partition, lit(0))
    )


def _validation_outcome(**rejection_rules: Column) -> Column:
    return coalesce(first_matching_label(rejection_rules), lit(ACCEPTED))


def _vector_field(vector: ColumnLike, name: str) -> Column:
    return _ENTRY_PARSERS[parse_column_types(LIVE_POSITIONS.columns)[name]](
        get(vector, _VECTOR_FIELD_INDEXES[name])
    )


@cache
def _states_with_raw_timestamps() -> Column:
    """The JSON reader respells numbers that are no integers, so ``1.7e9`` looks like ``1700000000.0``.

    The few messages with such a time are parsed again, in a way that tells the two apart. That
    fails for a message with a repeated key, whose times then get the benefit of the doubt.
    """
    time_index = _VECTOR_FIELD_INDEXES["time_position"]

    def restore_timestamp(vector: Column, raw_vector: Column) -> Column:
        fallback_timestamp = (
            finite_number(get(vector, time_index)).try_cast("bigint").cast("string")
        )
        timestamp = when(raw_vector.isNull(), fallback_timestamp).otherwise(
            get_string_or_integer_text(raw_vector, f"$[{time_index}]")
        )
        return transform(
            vector,
            lambda entry, index: when(index == time_index, timestamp).otherwise(entry),
        )

    needs_reparse = exists(
        "states", lambda vector: get(vector, time_index).contains(".")
    )
    raw_vectors = coalesce(parse_array_lenient("value", "states", "variant"), array())
    return when(
        needs_reparse, zip_with("states", raw_vectors, restore_timestamp)
    ).otherwise(col("states"))


def _has_key(vector: Column) -> Column:
    return (
        _vector_field(vector, "icao24").isNotNull()
        & _vector_field(vector, "time_position").isNotNull()
    )


@cache
def _aircraft_message_metadata() -> list[Column]:
    return alias_columns(
        unreadable=col("document").isNull(),
        message_bytes=octet_length("value"),
        message_accepted=is_true(exists("states", _has_key)),
        bare_message=when(size("states") > 0, None).otherwise(col("value")),
    )


@cache
def _position_fields() -> dict[str, Column]:
    return {name: _vector_field("vector", name) for name in _VECTOR_FIELD_INDEXES}


def aircraft_events(messages: DataFrame) -> DataFrame:
    """Decode aircraft messages into one event per state vector, with the ``LIVE_POSITIONS`` columns.

    ``event_index`` is the vector's index within its message. A message without vectors yields one
    event with index 0. ``payload`` holds the vector, or the message if there is none, for quarantining.
    """
    messages = _with_log_order(messages)
    metadata_cols = [name for name in messages.columns if name != "value"]
    fallback_states = when(
        col("document").isNotNull(),
        parse_array_lenient("value", "states", "array<string>"),
    )
    outcome = _validation_outcome(
        unreadable=col("unreadable"),
        no_states=col("place").isNull(),
        no_icao24=col("icao24").isNull(),
        no_time=col("time_position").isNull(),
    )
    return (
        with_parsed_json(messages, "states: array<array<string>>")
        .withColumn(
            "states", _evaluate_once(coalesce("document.states", fallback_states))
        )
        .withColumn("states", _evaluate_once(_states_with_raw_timestamps()))
        .select(*metadata_cols, "states", *_aircraft_message_metadata())
        .select("*", posexplode_outer("states").alias("place", "vector"))
        .withColumns(_position_fields())
        .select(
            *metadata_cols,
            *LIVE_POSITIONS.names,
            "message_bytes",
            "message_accepted",
            *alias_columns(
                event_index=coalesce("place", lit(0)).cast("bigint"),
                outcome=outcome,
                payload=coalesce("bare_message", to_json("vector")),
            ),
        )
    )


@cache
def _report_fields() -> dict[str, Column]:
    def get_finite_number(field_path: str) -> Column:
        # The JSON reader parses the strings "NaN" and "Infinity" as numbers.
        value = col(f"document.{field_path}")
        return when(F.abs(value) < math.inf, value)

    return {
        "lat": get_finite_number("coord.lat"),
        "lon": get_finite_number("coord.lon"),
        "dt": from_epoch("document.dt"),
        "temp": get_finite_number("main.temp"),
        "humidity": col("document.main.humidity"),
        "clouds": col("document.clouds.all"),
        "visibility": col("document.visibility"),
        "wind_speed": get_finite_number("wind.speed"),
        "wind_deg": col("document.wind.deg"),
        "wind_gust": get_finite_number("wind.gust"),
        "rain_1h": get_finite_number("rain.1h"),
        "snow_1h": get_finite_number("snow.1h"),
        "weather_main": get_json_string("document.weather", "$[0].main"),
        "weather_description": get_json_string("document.weather", "$[0].description"),
    }


def weather_events(messages: DataFrame) -> DataFrame:
    """Decode each message into one event with the ``LIVE_REPORTS`` columns. Fields of the wrong type become null."""
    messages = _with_log_order(messages)
    metadata_cols = [name for name in messages.columns if name != "value"]
    outcome = _validation_outcome(
        unreadable=col("document").isNull(),
        no_lat=col("lat").isNull(),
        no_lon=col("lon").isNull(),
        no_time=col("dt").isNull(),
    )
    return (
        with_parsed_json(messages, _WEATHER_MESSAGE_SCHEMA)
        .withColumns(_report_fields())
        .select(
            *metadata_cols,
            *LIVE_REPORTS.names,
            *alias_columns(
                message_bytes=octet_length("value"),
                message_accepted=outcome == ACCEPTED,
                event_index=lit(0).cast("bigint"),
                outcome=outcome,
                payload="value",
            ),
        )
    )


def accepted(events: DataFrame) -> DataFrame:
    """Filter to accepted events, keeping all versions."""
    return events.filter(col("outcome") == ACCEPTED)


def _get_latest_accepted_rows(events: DataFrame, spec: TableSpec) -> DataFrame:
    return latest_per_key(
        accepted(events).select(*spec.stored_names), spec.key, spec.version
    )


def build_positions_snapshot(messages: DataFrame) -> DataFrame:
    """Compute the final state of ``LIVE_POSITIONS`` from the given messages in a single batch."""
    return _get_latest_accepted_rows(aircraft_events(messages), LIVE_POSITIONS)


def build_reports_snapshot(messages: DataFrame) -> DataFrame:
    """Compute the final state of ``LIVE_REPORTS`` from the given messages in a single batch."""
    return _get_latest_accepted_rows(weather_events(messages), LIVE_REPORTS)
