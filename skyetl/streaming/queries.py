"""Streaming jobs exposed as reports: replay the raw zone's messages, then read the stored output.

Each call runs in a new scratch folder under the shared folder and stops once all available data is processed.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyetl import files, jobs
from skyetl.cleaning.zone import Source, resolve_raw_zone
from skyetl.plans.star_schema import dim_airlines, dim_airports
from skyetl.plans.traffic import flight_legs, merge_track_segments
from skyetl.quality.run_metrics import RunMetrics
from skyetl.runtime import materialize, new_scratch_path
from skyetl.sinks.deltas import ChangeListener
from skyetl.sinks.stores import Lake
from skyetl.sources.raw import (
    AIRCRAFT_MESSAGES,
    FLIGHT_SAMPLE,
    WEATHER_MESSAGES,
    RawDataset,
)
from skyetl.sources.topics import (
    BATCH_BYTES,
    KEYED_MESSAGE_COLUMNS,
    FileTopic,
    replay_in_offset_order,
)
from skyetl.streaming import (
    event_logs,
    hourly_kappa,
    ingest,
    monitoring,
    publishing,
    serving,
    unified_kpi,
    views,
)
from skyetl.streaming.incremental import LiveView
from skyetl.streaming.runner import AVAILABLE_NOW, await_all_termination
from skyetl.streaming.speed_layer import SpeedLayer

_MESSAGE_DATASETS = {"aircraft": AIRCRAFT_MESSAGES, "weather": WEATHER_MESSAGES}


def _create_replay_topic(
    spark: SparkSession, source: Source, dataset: RawDataset
) -> FileTopic:
    return FileTopic.replaying(dataset, resolve_raw_zone(spark, source).folder)


def _run_ingest(
    spark: SparkSession, source: Source, job: ingest.IngestJob, messages: RawDataset
) -> DataFrame:
    lake = Lake(spark, new_scratch_path(spark, job.table.name))
    await_all_termination(
        job.start(
            spark,
            _create_replay_topic(spark, source, messages),
            lake,
            f"{lake.folder}/_state",
            AVAILABLE_NOW,
        )
    )
    return lake.table(job.table).read()


def _run_speed_layer(
    spark: SparkSession,
    source: Source,
    *live_views: LiveView,
    listeners: Mapping[LiveView, ChangeListener] | None = None,
) -> SpeedLayer:
    zone = (
        None if live_views == (views.TRACK_PIECES,) else resolve_raw_zone(spark, source)
    )
    layer = SpeedLayer(
        spark, new_scratch_path(spark, "speed-layer"), live_views, zone, listeners
    )
    aircraft, weather = (
        (
            _create_replay_topic(spark, source, messages)
            if any(view.depends_on(events) for view in live_views)
            else None
        )
        for messages, events in zip(
            _MESSAGE_DATASETS.values(),
            (views.LOCATED_POSITIONS, views.LOCATED_REPORTS),
            strict=True,
        )
    )
    await_all_termination(layer.start(aircraft, weather))
    return layer


def _materialize_view(spark: SparkSession, source: Source, view: LiveView) -> DataFrame:
    return _run_speed_layer(spark, source, view).read(view)


def _run_monitor(
    spark: SparkSession,
    source: Source,
    kind: type[monitoring.Monitor],
    *topic_names: str,
) -> DataFrame:
    folder = new_scratch_path(spark, "monitoring")
    monitor = kind(spark, folder)
    topics = {
        name: _create_replay_topic(spark, source, _MESSAGE_DATASETS[name])
        for name in topic_names
    }
    for replay_topics in (
        replay_in_offset_order(spark, topics)
        if kind is monitoring.LatencyMonitor
        else [topics]
    ):
        await_all_termination(
            monitoring.start_monitors(
                spark, replay_topics, [monitor], f"{folder}/_state"
            )
        )
    return monitor.read()


def aircraft_stream_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the aircraft messages into a table keyed by aircraft and time."""
    return _run_ingest(spark, source, ingest.AIRCRAFT_INGEST, AIRCRAFT_MESSAGES)


def weather_stream_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the weather messages into a table keyed by location and time."""
    return _run_ingest(spark, source, ingest.WEATHER_INGEST, WEATHER_MESSAGES)


def place_current_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest weather report for each location."""
    return _run_ingest(spark, source, ingest.CURRENT_WEATHER_INGEST, WEATHER_MESSAGES)


def position_airport(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each live position with its nearest airport."""
    layer = SpeedLayer(
        spark,
        new_scratch_path(spark, "speed-layer"),
        [],
        resolve_raw_zone(spark, source),
    )
    await_all_termination(
        layer.start(
            aircraft=FileTopic.replaying(
                AIRCRAFT_MESSAGES, resolve_raw_zone(spark, source).folder
            )
        )
    )
    return layer.positions.read().select(
        "icao24", "time_position", "airport_code", "airport_name", "distance_km"
    )


def airport_risk_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weather risk per airport and hour."""
    return _materialize_view(spark, source, views.AIRPORT_RISKS)


def stream_flight_weather_join(spark: SparkSession, source: Source) -> DataFrame:
    """Join live positions with live weather on airport and time."""
    return _materialize_view(spark, source, views.POSITION_WEATHER)


def flights_at_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Count aircraft per airport and hour by the weather risk they encountered."""
    return _materialize_view(spark, source, views.AIRCRAFT_AT_RISK)


def takeoffs_and_landings(spark: SparkSession, source: Source) -> DataFrame:
    """Detect takeoffs and landings in the aircraft stream."""
    return _materialize_view(spark, source, views.MOVEMENTS)


def live_delay_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate delays by matching takeoffs and landings to the flight schedule."""
    return _materialize_view(spark, source, views.DELAY_ESTIMATES)


def live_airport_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Return movements, estimated delay and weather risk per airport and hour."""
    return _materialize_view(spark, source, views.AIRPORT_KPI)


def recent_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Return the estimated delay over a one-hour window that slides every 15 minutes."""
    return _materialize_view(spark, source, views.RECENT_DELAYS)


def aircraft_track_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each aircraft's continuous tracks with their length and maximum altitude."""
    return merge_track_segments(_materialize_view(spark, source, views.TRACK_PIECES))


def live_kpi_publish(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the live KPIs as messages and read them back as a consumer would."""
    topic = FileTopic(
        new_scratch_path(spark, publishing.KPI_TOPIC), columns=KEYED_MESSAGE_COLUMNS
    )
    _run_speed_layer(
        spark,
        source,
        views.AIRPORT_KPI,
        listeners={views.AIRPORT_KPI: publishing.KpiPublisher(topic)},
    )
    return publishing.consume_kpis(topic.read(spark))


def lambda_serving(
    spark: SparkSession, source: Source, *, cut_off: datetime = serving.DEFAULT_CUT_OFF
) -> DataFrame:
    """Return departure delays per airport, using the batch view before the cut-off and the speed view from then on."""
    zone = resolve_raw_zone(spark, source)
    folder = _run_speed_layer(spark, source, serving.SPEED_VIEW).folder
    serving.write_batch_view(zone.flights, zone.airports, folder, cut_off)
    return serving.read_departure_delays(spark, folder, cut_off)


def live_weather_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Join aircraft with their airport's weather risks per 30-minute window."""
    return _materialize_view(spark, source, views.WEATHER_EXPOSURE)


def airport_traffic_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Count airborne and on-ground aircraft per airport over one-hour sliding windows."""
    return _materialize_view(spark, source, views.TRAFFIC_WINDOWS)


def live_flight_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Return flight legs, including incomplete ones, with delay and weather risk at origin and destination."""
    layer = _run_speed_layer(spark, source, *views.FLIGHT_LEG_VIEWS)
    return flight_legs(*map(layer.read, views.FLIGHT_LEG_VIEWS))


def stream_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Count accepted and rejected events in both topics, by rejection reason."""
    return _run_monitor(spark, source, monitoring.RejectMonitor, "aircraft", "weather")


def events_per_minute(spark: SparkSession, source: Source) -> DataFrame:
    """Count messages, events and bytes per topic and minute."""
    return _run_monitor(
        spark, source, monitoring.ThroughputMonitor, "aircraft", "weather"
    )


def stream_latency_sla(spark: SparkSession, source: Source) -> DataFrame:
    """Return lag, out-of-order counts and latency target breaches per topic and hour."""
    return _run_monitor(spark, source, monitoring.LatencyMonitor, "aircraft", "weather")


def distinct_aircraft_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct aircraft per grid cell and hour."""
    return _run_monitor(spark, source, monitoring.DensityMonitor, "aircraft")


def stream_enrich_names(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the flight events and enrich them with airline and airport names."""
    monthly_delays = resolve_raw_zone(spark, source).delay_monthly
    lake = Lake(spark, new_scratch_path(spark, "flight-events"))
    airports = materialize(dim_airports(monthly_delays))
    airlines = materialize(dim_airlines(monthly_delays))
    flights = _create_replay_topic(spark, source, FLIGHT_SAMPLE)
    await_all_termination(
        event_logs.start_name_enrichment(
            spark, flights, airports, airlines, lake.folder
        )
    )
    return lake.table(event_logs.ENRICHED_FLIGHT_EVENTS).read().drop("flight_date")


def flights_all_log(spark: SparkSession, source: Source) -> DataFrame:
    """Write historical flights and live positions into one event log."""
    return event_logs.extend_flight_log(
        resolve_raw_zone(spark, source), new_scratch_path(spark, "logs")
    )


def weather_all_log(spark: SparkSession, source: Source) -> DataFrame:
    """Write daily and live weather into one event log."""
    return event_logs.extend_weather_log(
        resolve_raw_zone(spark, source), new_scratch_path(spark, "logs")
    ).drop("entity_id")


def unified_log_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Write both unified logs and replay them into one daily KPI per airport."""
    return unified_kpi.refresh_airport_days(
        resolve_raw_zone(spark, source), new_scratch_path(spark, "logs")
    )


def kappa_hourly_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Write both unified logs and replay them, in at least two batches, into hourly airport KPIs."""
    zone = resolve_raw_zone(spark, source)
    lake = Lake(spark, new_scratch_path(spark, "logs"))
    event_logs.update_event_logs(zone, lake.folder)
    logs = [
        event_logs.log_as_topic(lake.folder, log)
        for log in (event_logs.FLIGHTS_ALL, event_logs.WEATHER_ALL)
    ]
    topics = [
        log.in_batches_of(
            min(files.get_size_bytes(spark, log.path) * 3 // 4 + 1, BATCH_BYTES)
        )
        for log in logs
    ]
    await_all_termination(hourly_kappa.start_hourly_kpi(*topics, zone, lake.folder))
    return lake.table(hourly_kappa.HOURLY_KPI.table).read()


def kappa_replay(
    spark: SparkSession,
    source: Source,
    *,
    revised_min: int = jobs.REVISED_DELAY_THRESHOLD_MIN,
) -> DataFrame:
    """Replay the flight log with the default and then a revised delay threshold, and compare the results."""
    log = _create_replay_topic(spark, source, FLIGHT_SAMPLE)
    folder = new_scratch_path(spark, "kappa")
    return jobs.run_kappa_replay(
        spark, log, folder, RunMetrics(spark, folder), revised_min
    )
