"""Subcommands for streaming jobs. Each resumes from its checkpoint in the lake."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from skyetl import jobs
from skyetl.cleaning.zone import RawZone
from skyetl.cli.arguments import (
    LAKE_ARG,
    RAW_ARG,
    RESULT_ARGS,
    SERVING_ARGS,
    STORE_ARGS,
    CommandRegistry,
    argument,
    write_or_show,
    lake_must_exist,
    key_value_argument,
    path,
    serving_store_from_args,
    store_from_args,
)
from skyetl.functions.delays import DELAY_THRESHOLD_MIN
from skyetl.learning.live_scoring import build_scoring_ingest
from skyetl.plans.star_schema import dim_airlines, dim_airports
from skyetl.plans.traffic import EventTimeWindows, flight_legs, merge_track_segments
from skyetl.runtime import materialize
from skyetl.sinks.stores import Lake
from skyetl.sources.raw import (
    AIRCRAFT_MESSAGES,
    FLIGHT_SAMPLE,
    WEATHER_DAILY,
    WEATHER_MESSAGES,
)
from skyetl.sources.topics import KEYED_MESSAGE_COLUMNS, FileTopic, Topic, resolve_topic
from skyetl.streaming import event_logs, hourly_kappa, kappa, monitoring, serving, views
from skyetl.streaming.ingest import (
    AIRCRAFT_INGEST,
    CURRENT_WEATHER_INGEST,
    WEATHER_INGEST,
    aircraft_coverage,
    live_table_status,
    start_archive,
)
from skyetl.streaming.publishing import KpiPublisher
from skyetl.streaming.runner import AVAILABLE_NOW, TriggerPolicy, await_all_termination
from skyetl.streaming.speed_layer import SpeedLayer
from skyetl.streaming.unified_kpi import refresh_airport_days

commands = CommandRegistry()

_VIEWS = {view.table.name: view for view in (*views.LIVE_VIEWS, serving.SPEED_VIEW)}
_EVERY_MINUTE = TriggerPolicy(every_seconds=60)

_SUMMARIES = {
    "tables": live_table_status,
    "aircraft": aircraft_coverage,
    "tracks": lambda lake: merge_track_segments(
        lake.table(views.TRACK_PIECES.table).read()
    ),
    "flights": lambda lake: flight_legs(
        *[lake.table(view.table).read() for view in views.FLIGHT_LEG_VIEWS]
    ),
    "paths": lambda lake: hourly_kappa.compare_lambda_and_kappa(lake, lake),
    "latency": lambda lake: monitoring.LatencyMonitor(lake.spark, lake.folder).read(),
    "density": lambda lake: monitoring.DensityMonitor(lake.spark, lake.folder).read(),
}

_TOPIC_ADDRESS_HELP = "topic: kafka://servers/name, or a folder of Parquet segments"
_AIRCRAFT_TOPIC_ARG = argument(
    "--aircraft", f"aircraft {_TOPIC_ADDRESS_HELP}", required=True, metavar="TOPIC"
)
_WEATHER_TOPIC_ARG = argument(
    "--weather", f"weather {_TOPIC_ADDRESS_HELP}", required=True, metavar="TOPIC"
)
_SOURCE_OPTION_ARG = key_value_argument(
    "--source-option", "an option of the Kafka or file source"
)
_SOURCE_ARGS = (
    argument(
        "--start",
        "where the very first run begins",
        choices=("latest", "earliest"),
        default="latest",
    ),
    _SOURCE_OPTION_ARG,
)
_TRIGGER_ARGS = (
    argument("--every", "seconds between micro-batches", type=float, metavar="SECONDS"),
    argument("--once", "work off what has arrived, then stop", action="store_true"),
)
_WINDOW_ARGS = (
    argument(
        "--window",
        "length of the traffic and exposure windows; fixed for a lake",
        type=int,
        metavar="MINUTES",
    ),
    argument(
        "--slide",
        "time between the starts of such windows; they tumble by default",
        type=int,
        metavar="MINUTES",
    ),
)


def _topic_from_args(address: str, args: Namespace) -> Topic:
    return resolve_topic(address, args.start, options=dict(args.source_option))


def _topic_from_earliest(address: str, args: Namespace) -> Topic:
    return resolve_topic(address, "earliest", options=dict(args.source_option))


def _trigger_from_args(
    args: Namespace, default_trigger: TriggerPolicy = _EVERY_MINUTE
) -> TriggerPolicy:
    trigger = (
        default_trigger
        if args.every is None
        else TriggerPolicy(every_seconds=args.every)
    )
    return args.metrics.watching(AVAILABLE_NOW if args.once else trigger)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


@commands.add(
    argument("--aircraft", f"aircraft {_TOPIC_ADDRESS_HELP}", metavar="TOPIC"),
    argument("--weather", f"weather {_TOPIC_ADDRESS_HELP}", metavar="TOPIC"),
    *STORE_ARGS,
    *_SOURCE_ARGS,
    *_TRIGGER_ARGS,
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream aircraft positions (every 15 s), weather reports (every 30 s) or both into their tables."""
    job_addresses = ((AIRCRAFT_INGEST, args.aircraft), (WEATHER_INGEST, args.weather))
    job_topics = [
        (job, _topic_from_args(address, args))
        for job, address in job_addresses
        if address
    ]
    if not job_topics:
        raise ValueError("Name a topic with --aircraft or --weather.")
    store = store_from_args(spark, args)
    state_path = f"{args.lake}/_state"
    record_batch = args.metrics.record_batch
    await_all_termination(
        *[
            job.start(
                spark,
                topic,
                store,
                state_path,
                _trigger_from_args(args, job.pace),
                record_batch,
            )
            for job, topic in job_topics
        ]
    )


@commands.add(
    _AIRCRAFT_TOPIC_ARG, _WEATHER_TOPIC_ARG, RAW_ARG, _SOURCE_OPTION_ARG, *_TRIGGER_ARGS
)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the unmodified messages from both topics in the raw zone."""
    topics = {
        AIRCRAFT_MESSAGES: _topic_from_earliest(args.aircraft, args),
        WEATHER_MESSAGES: _topic_from_earliest(args.weather, args),
    }
    await_all_termination(
        *[
            start_archive(spark, topic, dataset, args.raw, _trigger_from_args(args))
            for dataset, topic in topics.items()
        ]
    )


@commands.add(_WEATHER_TOPIC_ARG, LAKE_ARG, *_SOURCE_ARGS, *_TRIGGER_ARGS)
def current_weather(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest weather report for each location."""
    topic = _topic_from_args(args.weather, args)
    trigger = _trigger_from_args(args, CURRENT_WEATHER_INGEST.pace)
    await_all_termination(
        CURRENT_WEATHER_INGEST.start(
            spark, topic, Lake(spark, args.lake), f"{args.lake}/_state", trigger
        )
    )


@commands.add(
    _AIRCRAFT_TOPIC_ARG,
    _WEATHER_TOPIC_ARG,
    RAW_ARG,
    LAKE_ARG,
    argument(
        "--views",
        "tables to keep; all by default",
        choices=_VIEWS,
        nargs="+",
        default=list(_VIEWS),
    ),
    argument(
        "--publish",
        f"send changed airport KPIs to this {_TOPIC_ADDRESS_HELP}",
        metavar="TOPIC",
    ),
    *_WINDOW_ARGS,
    *SERVING_ARGS,
    *_SOURCE_ARGS,
    *_TRIGGER_ARGS,
)
def speed_layer(spark: SparkSession, args: Namespace) -> None:
    """Maintain exact live tables of movements, delays, weather risk and airport KPIs."""
    listeners = {}
    if args.publish:
        listeners[views.AIRPORT_KPI] = KpiPublisher(
            resolve_topic(args.publish, columns=KEYED_MESSAGE_COLUMNS)
        )
    available_views = dict(_VIEWS)
    if args.window:
        windows = EventTimeWindows(args.window, args.slide)
        available_views |= {
            view.table.name: view
            for view in (
                views.weather_exposure(windows),
                views.traffic_windows(windows),
            )
        }
    selected_views = [available_views[name] for name in args.views]
    store = serving_store_from_args(spark, args)
    layer = SpeedLayer(
        spark, args.lake, selected_views, RawZone(spark, args.raw), listeners, store
    )
    jobs.live_airport_kpi(
        layer,
        _topic_from_args(args.aircraft, args),
        _topic_from_args(args.weather, args),
        args.metrics,
        _trigger_from_args(args),
    )


@commands.add(
    _AIRCRAFT_TOPIC_ARG, _WEATHER_TOPIC_ARG, LAKE_ARG, *_SOURCE_ARGS, *_TRIGGER_ARGS
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Monitor rejected messages, throughput, latency and traffic density for both topics."""
    topics = {
        "aircraft": _topic_from_args(args.aircraft, args),
        "weather": _topic_from_args(args.weather, args),
    }
    monitors = [monitor_cls(spark, args.lake) for monitor_cls in monitoring.MONITORS]
    await_all_termination(
        monitoring.start_monitors(
            spark, topics, monitors, f"{args.lake}/_monitors", _trigger_from_args(args)
        )
    )


@commands.add(
    path("--model", "model that train-hourly saved"),
    _WEATHER_TOPIC_ARG,
    RAW_ARG,
    *STORE_ARGS,
    *_SOURCE_ARGS,
    *_TRIGGER_ARGS,
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Predict the weather-delay probability for each live airport weather report."""
    job = build_scoring_ingest(args.model, RawZone(spark, args.raw).airports)
    topic = _topic_from_args(args.weather, args)
    trigger = _trigger_from_args(args, job.pace)
    await_all_termination(
        job.start(
            spark, topic, store_from_args(spark, args), f"{args.lake}/_state", trigger
        )
    )


@commands.add(RAW_ARG, LAKE_ARG, *_TRIGGER_ARGS)
def enrich(spark: SparkSession, args: Namespace) -> None:
    """Stream sample flights from the raw zone, enrich them with airline and airport names, and append them."""
    monthly_df = RawZone(spark, args.raw).delay_monthly
    flights_topic = FileTopic.replaying(FLIGHT_SAMPLE, args.raw)
    airports_df = materialize(dim_airports(monthly_df))
    airlines_df = materialize(dim_airlines(monthly_df))
    await_all_termination(
        event_logs.start_name_enrichment(
            spark,
            flights_topic,
            airports_df,
            airlines_df,
            args.lake,
            _trigger_from_args(args),
        )
    )


@commands.add(
    argument("kpi", "table to compute", choices=("routes", "airports")),
    RAW_ARG,
    path("--output", "folder of this version; a new one replays from the first record"),
    argument(
        "--delayed-from",
        "minutes from which airports count a delay",
        type=int,
        default=DELAY_THRESHOLD_MIN,
    ),
    argument(
        "--buckets",
        "parts in which a new version keeps its flights",
        type=int,
        default=kappa.DEFAULT_NUM_BUCKETS,
    ),
    *_TRIGGER_ARGS,
)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Compute a historical KPI by replaying the raw zone's flights and daily weather as streams."""
    flights_topic, weather_topic = (
        FileTopic.replaying(dataset, args.raw)
        for dataset in (FLIGHT_SAMPLE, WEATHER_DAILY)
    )
    kpi = kappa.ROUTE_WEATHER_KPI
    if args.kpi == "airports":
        kpi = kappa.airport_delay_kpi(args.delayed_from)
        weather_topic = None
    await_all_termination(
        kappa.KpiReplay(spark, args.output, kpi, args.buckets).start(
            flights_topic, weather_topic, _trigger_from_args(args)
        )
    )


@commands.add(RAW_ARG, LAKE_ARG)
def unify(spark: SparkSession, args: Namespace) -> None:
    """Append to the unified flight and weather logs and refresh their daily airport KPI."""
    refresh_airport_days(
        RawZone(spark, args.raw), args.lake, args.metrics.watching(AVAILABLE_NOW)
    )


@commands.add(RAW_ARG, LAKE_ARG, lake_must_exist, *_TRIGGER_ARGS)
def replay_hours(spark: SparkSession, args: Namespace) -> None:
    """Stream the lake's unified logs and maintain hourly airport KPIs for live and historical data."""
    log_topics = [
        event_logs.log_as_topic(args.lake, log)
        for log in (event_logs.FLIGHTS_ALL, event_logs.WEATHER_ALL)
    ]
    await_all_termination(
        hourly_kappa.start_hourly_kpi(
            *log_topics, RawZone(spark, args.raw), args.lake, _trigger_from_args(args)
        )
    )


@commands.add(
    RAW_ARG,
    LAKE_ARG,
    *RESULT_ARGS,
    argument(
        "--cut-off", "ISO instant, UTC by default", type=_parse_timestamp, required=True
    ),
)
def merge_views(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the batch view up to a cut-off and merge it with the speed layer's view."""
    raw_zone = RawZone(spark, args.raw)
    serving.write_batch_view(
        raw_zone.flights, raw_zone.airports, args.lake, args.cut_off
    )
    write_or_show(serving.read_departure_delays(spark, args.lake, args.cut_off), args)


@commands.add(
    argument("summary", "what to put together", choices=_SUMMARIES),
    LAKE_ARG,
    lake_must_exist,
    *RESULT_ARGS,
)
def summarise(spark: SparkSession, args: Namespace) -> None:
    """Compute a summary of the live tables on demand."""
    write_or_show(_SUMMARIES[args.summary](Lake(spark, args.lake)), args)
