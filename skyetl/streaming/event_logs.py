"""Append-only event logs that can be replayed as streams.

The unified logs store historical and live data in a common envelope schema. Each update appends
new or changed events as a new ``revision``. When a correction changes a flight's event time,
a tombstone (``withdrawn``) is appended for the old event.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    month,
    struct,
    to_json,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from skyetl.cleaning.messages import LIVE_POSITIONS
from skyetl.cleaning.zone import RawZone
from skyetl.functions import alias_columns, all_not_null
from skyetl.functions.clock import to_instant, utc_date
from skyetl.functions.weather import (
    MS_PER_KNOT,
    report_in_common_units,
    risk_from_conditions,
    normalize_conditions,
)
from skyetl.plans.traffic import locate_positions, locate_reports
from skyetl.runtime import run_concurrently
from skyetl.sinks.deltas import DeltaTable
from skyetl.sinks.partitioned import PartitionedTable
from skyetl.sinks.spec import (
    TOMBSTONE_COLUMN,
    Partitioning,
    TableSpec,
    by_month,
    derived_table_spec,
)
from skyetl.sources.topics import FileTopic, Topic
from skyetl.streaming.runner import AVAILABLE_NOW, TriggerPolicy, start_stream

# Maps the live feed's condition labels to those used in the daily history.
_CONDITION_SYNONYMS = {"THUNDERSTORM": "STORM", "CLOUDS": "CLOUDY"}


def _utc_month() -> Column:
    event_date = utc_date("event_time")
    return year(event_date) * 100 + month(event_date)


_ENVELOPE_SCHEMA = "source string, event_type string, entity_id string, event_time timestamp, airport string"

FLIGHTS_ALL = derived_table_spec(
    name="flights_all",
    description="Historic flights and live aircraft positions as one event log",
    columns=f"{_ENVELOPE_SCHEMA}, payload string",
    partitioning=Partitioning("part_month", _utc_month),
    key=("source", "entity_id", "event_time"),
    version=("revision",),
)

WEATHER_ALL = derived_table_spec(
    name="weather_all",
    description="Daily weather history and live reports as one event log in common units",
    columns=f"""
        {_ENVELOPE_SCHEMA}, temperature_c double, wind_speed_ms double, visibility_km double,
        precip_mm double, conditions string
    """,
    partitioning=FLIGHTS_ALL.partitioning,
    key=FLIGHTS_ALL.key,
    version=FLIGHTS_ALL.version,
)

ENRICHED_FLIGHT_EVENTS = TableSpec(
    name="curated_flight_events",
    description="Flight events with airline and airport names",
    columns="""
        seq_no bigint, flight_id string, airline string, airline_name string, origin_airport string,
        origin_name string, dest_airport string, dest_name string, flight_date date
    """,
    partitioning=by_month("flight_date"),
    key=("seq_no",),
)


def _json_payload(columns: list[str]) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def flight_events(
    flights: DataFrame, positions: DataFrame, airports: DataFrame
) -> DataFrame:
    """Build ``FLIGHTS_ALL`` events. A flight's event time is its scheduled departure in UTC."""
    utc_offsets = airports.select(
        col("airport_code").alias("origin_airport"), "utc_offset_min"
    )
    envelope_columns = ("seq_no", "flight_id", "origin_airport")
    historic_df = (
        flights.filter(all_not_null("scheduled_departure"))
        .join(utc_offsets, "origin_airport")
        .select(
            *alias_columns(
                source=lit("historic"),
                event_type=lit("flight"),
                entity_id="flight_id",
                event_time=to_instant("scheduled_departure", "utc_offset_min"),
                airport="origin_airport",
                payload=_json_payload(
                    [name for name in flights.columns if name not in envelope_columns]
                ),
            )
        )
    )
    live_df = locate_positions(positions, airports).select(
        *alias_columns(
            source=lit("live"),
            event_type=lit("position"),
            entity_id="icao24",
            event_time="time_position",
            airport="airport_code",
            payload=_json_payload(
                [
                    name
                    for name in LIVE_POSITIONS.names
                    if name not in LIVE_POSITIONS.key
                ]
            ),
        )
    )
    return historic_df.unionByName(live_df)


def weather_log_events(
    weather: DataFrame, reports: DataFrame, airports: DataFrame
) -> DataFrame:
    """Build ``WEATHER_ALL`` events. Daily records are timestamped at local midnight; live entity IDs are coordinates."""
    historic_df = weather.join(
        airports.select("airport_code", "utc_offset_min"), "airport_code"
    ).select(
        *alias_columns(
            source=lit("historic"),
            event_type=lit("daily"),
            entity_id="airport_code",
            event_time=to_instant(col("date").cast("timestamp_ntz"), "utc_offset_min"),
            airport="airport_code",
            wind_speed_ms=col("wind_speed_kt") * MS_PER_KNOT,
        ),
        "temperature_c",
        "visibility_km",
        "precip_mm",
        "conditions",
    )
    measures = report_in_common_units()
    measures["temperature_c"] = F.round(measures["temperature_c"], 2)
    live_df = locate_reports(reports, airports).select(
        *alias_columns(
            source=lit("live"),
            event_type=lit("current"),
            entity_id=concat_ws(",", "lat", "lon"),
            event_time="dt",
            airport="airport_code",
            conditions=normalize_conditions("weather_main"),
            **measures,
        )
    )
    return historic_df.unionByName(live_df).replace(
        _CONDITION_SYNONYMS, subset="conditions"
    )


def _update_event_log(event_log: DeltaTable, changes: DataFrame) -> DataFrame:
    last_revision = (
        event_log.read_all_versions().agg(F.max("revision")).first()[0]
        if event_log.exists()
        else None
    )
    event_log.apply(changes, (last_revision or 0) + 1)
    return event_log.read()


def extend_flight_log(zone: RawZone, folder: str) -> DataFrame:
    """Append new or changed flights and positions to ``flights_all`` and return its current events.

    Events missing from the raw zone are retained, unless the zone has a newer version of the same flight.
    """
    event_log = DeltaTable(zone.spark, folder, FLIGHTS_ALL)
    changes = event_log.changes(
        flight_events(zone.flights, zone.positions, zone.airports), event_log.read()
    )
    if event_log.exists():
        source_keys = zone.flights.select(
            *alias_columns(
                source=lit("historic"), entity_id="flight_id", is_known=lit(True)
            )
        )
        changes = changes.join(source_keys, ["source", "entity_id"], "left").filter(
            ~col(TOMBSTONE_COLUMN) | col("is_known")
        )
    return _update_event_log(event_log, changes)


def extend_weather_log(zone: RawZone, folder: str) -> DataFrame:
    """Append new or changed daily records and live reports to ``weather_all`` and return its current events."""
    event_log = DeltaTable(zone.spark, folder, WEATHER_ALL)
    changes = event_log.changes(
        weather_log_events(zone.weather, zone.live_reports, zone.airports),
        event_log.read(),
    )
    return _update_event_log(event_log, changes.filter(~col(TOMBSTONE_COLUMN)))


def update_event_logs(zone: RawZone, folder: str) -> None:
    """Update both unified logs concurrently."""
    updaters = {FLIGHTS_ALL: extend_flight_log, WEATHER_ALL: extend_weather_log}
    run_concurrently(
        zone.spark,
        {spec.name: partial(update, zone, folder) for spec, update in updaters.items()},
    )


def log_as_topic(folder: str, spec: TableSpec) -> FileTopic:
    """Expose a stored log as a topic that starts at the first event and includes every revision."""
    return FileTopic(f"{folder}/{spec.name}", columns=spec.stored_columns)


def active_event_airport() -> Column:
    """Return the event's airport, or null for a tombstone."""
    return when(~col(TOMBSTONE_COLUMN), col("airport"))


def event_risk() -> Column:
    """Return the weather risk of a ``WEATHER_ALL`` event."""
    return risk_from_conditions("conditions", "wind_speed_ms", "visibility_km")


def enrich_with_names(
    events: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Enrich batch or streaming flight events with names from the airline and airport dimensions."""
    carriers = airlines.select(
        *alias_columns(airline="carrier_code", airline_name="carrier_name")
    )
    origins = airports.select(
        *alias_columns(origin_airport="airport_code", origin_name="airport_name")
    )
    destinations = airports.select(
        *alias_columns(dest_airport="airport_code", dest_name="airport_name")
    )
    return (
        events.join(carriers, "airline", "left")
        .join(origins, "origin_airport", "left")
        .join(destinations, "dest_airport", "left")
    )


def start_name_enrichment(
    spark: SparkSession,
    flights: Topic,
    airports: DataFrame,
    airlines: DataFrame,
    folder: str,
    pace: TriggerPolicy = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that appends enriched flight events, deduplicated within and across batches."""
    table = PartitionedTable(spark, folder, ENRICHED_FLIGHT_EVENTS)

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        events = batch_df.filter(all_not_null("flight_id")).select(
            "seq_no",
            "flight_id",
            "airline",
            "origin_airport",
            "dest_airport",
            "flight_date",
        )
        table.append_new(enrich_with_names(events.distinct(), airports, airlines))

    return start_stream(
        spark, {"flights": flights}, append_batch, f"{folder}/_name_enrichment", pace
    )
