"""Daily airport KPI over historical and live data, computed by replaying the two unified event logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, get_json_object, lit, when

from skyetl.cleaning.zone import RawZone
from skyetl.functions import alias_columns, all_not_null
from skyetl.functions.clock import local_date
from skyetl.functions.delays import mean_delay_from_aggregates, merge_delay_aggregates
from skyetl.functions.weather import risk_level
from skyetl.sinks.spec import (
    Partitioning,
    TableSpec,
    by_hour,
    by_month,
    derived_table_spec,
    streaming_table_spec,
)
from skyetl.streaming.event_logs import (
    FLIGHTS_ALL,
    WEATHER_ALL,
    event_risk,
    update_event_logs,
    log_as_topic,
    active_event_airport,
)
from skyetl.streaming.kappa import (
    DELAY_AGGREGATES_SCHEMA,
    LogStateSpec,
    KpiReplay,
    AggregateKpi,
    tally_delays,
)
from skyetl.streaming.runner import AVAILABLE_NOW, TriggerPolicy, await_all_termination

UNIFIED_TRAFFIC = TableSpec(
    name="curated_unified_traffic",
    description="The current revision of every event of the unified flight log",
    columns="""
        event_type string, entity_id string, event_time timestamp, airport string, date date, arrival_delay_min int
    """,
    # Partition high-volume positions by hour and flights by month. Months are negated to keep the two separate.
    partitioning=Partitioning(
        "part_period",
        lambda: when(
            col("event_type") == "flight", -FLIGHTS_ALL.partitioning.number()
        ).otherwise(by_hour("event_time").number()),
    ),
    key=("event_type", "entity_id", "event_time"),
    version=("revision", "batch_id"),
    deltas=True,
)

UNIFIED_WEATHER = TableSpec(
    name="curated_unified_weather",
    description="The current risk of every event of the unified weather log at an airport",
    columns="airport string, date date, event_type string, entity_id string, event_time timestamp, risk int",
    partitioning=by_month("date"),
    key=("airport", "date", "event_type", "entity_id", "event_time"),
    version=("revision", "batch_id"),
    deltas=True,
)

AIRPORT_DAY_AGGREGATES = streaming_table_spec(
    name="analytics_airport_day_tallies",
    description="Running sums per airport and local day: of its flights, and of each aircraft's positions",
    columns=f"airport string, date date, aircraft string, {DELAY_AGGREGATES_SCHEMA}, positions bigint",
    partitioning=by_month("date"),
    key=("airport", "date", "aircraft"),
)

AIRPORT_DAYS = derived_table_spec(
    name="analytics_airport_days",
    description="Historic flights, live traffic and the highest weather risk per airport and local day",
    columns="""
        airport string, date date, flights bigint, delayed_flights bigint, avg_arrival_delay double,
        positions bigint, aircraft bigint, risk_level string
    """,
    partitioning=by_month("date"),
    key=("airport", "date"),
)

UNIFIED_TABLES = (
    UNIFIED_TRAFFIC,
    UNIFIED_WEATHER,
    AIRPORT_DAY_AGGREGATES,
    AIRPORT_DAYS,
)


def _with_local_date(events: DataFrame, airports: DataFrame) -> DataFrame:
    utc_offsets = airports.select(
        col("airport_code").alias("airport"), "utc_offset_min"
    )
    events_with_offset = events.withColumn("airport", active_event_airport()).join(
        utc_offsets, "airport", "left"
    )
    return events_with_offset.withColumn(
        "date", local_date("event_time", coalesce("utc_offset_min", lit(0)))
    )


def _prepare_traffic_events(airports: DataFrame, events: DataFrame) -> DataFrame:
    delay = get_json_object("payload", "$.arrival_delay_min").try_cast("int")
    events_with_date = _with_local_date(events, airports)
    return events_with_date.withColumn(
        "arrival_delay_min", when(col("event_type") == "flight", delay)
    )


def _prepare_weather_events(airports: DataFrame, events: DataFrame) -> DataFrame:
    return _with_local_date(
        events.filter(all_not_null("airport")), airports
    ).withColumn("risk", event_risk())


def _add_traffic_measures(traffic: DataFrame) -> DataFrame:
    is_position = col("event_type") == "position"
    aircraft = when(is_position, col("entity_id")).otherwise("")
    return tally_delays(traffic).withColumns(
        {"aircraft": aircraft, "flights": ~is_position, "positions": is_position}
    )


def _build_airport_days(tallies: DataFrame, weather: DataFrame) -> DataFrame:
    key_columns = list(AIRPORT_DAYS.key)
    position_aggs = alias_columns(
        positions=F.sum("positions"), aircraft=count_if(col("positions") > 0)
    )
    daily_traffic = (
        tallies.groupBy(*key_columns)
        .agg(*merge_delay_aggregates(), *position_aggs)
        .withColumn("avg_arrival_delay", mean_delay_from_aggregates())
    )
    return daily_traffic.join(
        weather.groupBy(*key_columns).agg(
            risk_level(F.max("risk")).alias("risk_level")
        ),
        key_columns,
        "left",
    )


def airport_day_kpi(airports: DataFrame) -> AggregateKpi:
    """Define the KPI for a ``kappa.KpiReplay`` of ``flights_all`` and ``weather_all``, omitting days without traffic."""
    return AggregateKpi(
        AIRPORT_DAYS,
        _build_airport_days,
        AIRPORT_DAY_AGGREGATES,
        _add_traffic_measures,
        flights=LogStateSpec(
            UNIFIED_TRAFFIC, partial(_prepare_traffic_events, airports)
        ),
        weather=LogStateSpec(
            UNIFIED_WEATHER, partial(_prepare_weather_events, airports)
        ),
    )


def refresh_airport_days(
    zone: RawZone, folder: str, trigger: TriggerPolicy = AVAILABLE_NOW
) -> DataFrame:
    """Update both event logs under ``folder`` from the raw zone, replay the new events and return the KPI."""
    update_event_logs(zone, folder)
    replay = KpiReplay(zone.spark, folder, airport_day_kpi(zone.airports))
    await_all_termination(
        replay.start(
            log_as_topic(folder, FLIGHTS_ALL),
            log_as_topic(folder, WEATHER_ALL),
            trigger,
        )
    )
    return replay.read()
