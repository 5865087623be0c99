"""Live and historical hourly KPIs from the unified logs (Kappa), and reconciliation with the speed layer (Lambda)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, from_json, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from skyetl.cleaning.zone import RawZone
from skyetl.functions import is_true, alias_columns, all_not_null
from skyetl.functions.clock import DAY, HOUR, floor_timestamp, local_date
from skyetl.functions.delays import is_delayed
from skyetl.functions.weather import risk_level
from skyetl.plans.traffic import airport_live_kpi
from skyetl.sinks.spec import (
    Partitioning,
    TableSpec,
    by_day,
    by_hour,
    by_period,
    streaming_table_spec,
)
from skyetl.sinks.stores import Store
from skyetl.sources.topics import Topic
from skyetl.streaming.event_logs import event_risk, active_event_airport
from skyetl.streaming.incremental import ViewInput, LiveView, IncrementalViewMaintainer
from skyetl.streaming.runner import (
    AVAILABLE_NOW,
    TriggerPolicy,
    start_stream,
    filter_by_topic,
)
from skyetl.streaming.views import AIRPORT_KPI, DELAY_ESTIMATES, MOVEMENTS, REST_OF_HOUR

_AIRPORT_HOUR_KEY = list(AIRPORT_KPI.table.key)
_MEASURES = [name for name in AIRPORT_KPI.table.names if name not in _AIRPORT_HOUR_KEY]
_MEAN_TOLERANCE = 1e-6


def _partition_by_four_weeks(time_column: str) -> Partitioning:
    return by_period("part_four_weeks", time_column, 28 * DAY)


LOGGED_REPORTS = streaming_table_spec(
    name="curated_logged_reports",
    description="The current risk of every live report in the unified weather log",
    columns="entity_id string, event_time timestamp, airport_code string, risk int",
    partitioning=by_day("event_time"),
    key=("entity_id", "event_time"),
    version=("revision", "batch_id"),
)
LOGGED_POSITIONS = replace(
    LOGGED_REPORTS,
    name="curated_logged_positions",
    description="The current revision of every position in the unified flight log",
    columns="icao24 string, time_position timestamp, callsign string, on_ground boolean, airport_code string",
    partitioning=by_hour("time_position"),
    key=("icao24", "time_position"),
)
LOGGED_DEPARTURES = replace(
    LOGGED_REPORTS,
    name="curated_logged_departures",
    description="The current revision of every flight in the unified flight log; a withdrawn one has no airport",
    columns="entity_id string, event_time timestamp, airport_code string, departure_delay_min int",
    partitioning=_partition_by_four_weeks("event_time"),
)
LOGGED_DAYS = replace(
    LOGGED_REPORTS,
    name="curated_logged_days",
    description="The current risk of every day in the unified weather log",
    partitioning=_partition_by_four_weeks("event_time"),
)


def _with_source(view: LiveView, source: TableSpec | LiveView, name: str) -> LiveView:
    """Copy a single-input speed layer view with a different source and table name."""
    (view_input,) = view.inputs
    return replace(
        view,
        table=replace(view.table, name=name),
        inputs=(replace(view_input, source=source),),
    )


def _build_live_hourly_kpi(estimates: DataFrame, reports: DataFrame) -> DataFrame:
    windowed_df = reports.filter(all_not_null("airport_code")).withColumn(
        "window_start", floor_timestamp("event_time", HOUR)
    )
    return airport_live_kpi(
        estimates,
        windowed_df.groupBy(*_AIRPORT_HOUR_KEY).agg(
            risk_level(F.max("risk")).alias("risk_level")
        ),
    )


def _build_historic_hourly_kpi(
    departures: DataFrame, days: DataFrame, airports: DataFrame
) -> DataFrame:
    """Aggregate scheduled departures by airport and hour, with the weather risk for the window's local start date."""

    def with_local_date(df: DataFrame, time_column: str) -> DataFrame:
        with_offset_df = df.join(
            airports.select("airport_code", "utc_offset_min"), "airport_code", "left"
        )
        return with_offset_df.withColumn(
            "date", local_date(time_column, "utc_offset_min")
        )

    delay_column = "departure_delay_min"
    hourly_df = (
        departures.filter(all_not_null("airport_code"))
        .groupBy(
            "airport_code", floor_timestamp("event_time", HOUR).alias("window_start")
        )
        .agg(
            *alias_columns(
                movements=count("*"),
                delayed_flights=count_if(is_delayed(delay_column)),
                avg_delay_min=avg(delay_column),
            )
        )
    )
    daily_risk_df = with_local_date(days, "event_time").select(
        "airport_code", "date", risk_level("risk").alias("risk_level")
    )
    return with_local_date(hourly_df, "window_start").join(
        daily_risk_df, ["airport_code", "date"], "left"
    )


def _build_hourly_kpi(
    estimates: DataFrame,
    reports: DataFrame,
    departures: DataFrame,
    days: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    kpis_by_source = {
        "live": _build_live_hourly_kpi(estimates, reports),
        "historic": _build_historic_hourly_kpi(departures, days, airports),
    }
    live_df, historic_df = (
        df.select(lit(source).alias("source"), *AIRPORT_KPI.table.names)
        for source, df in kpis_by_source.items()
    )
    return live_df.unionByName(historic_df)


_MOVEMENTS = _with_source(MOVEMENTS, LOGGED_POSITIONS, "analytics_logged_movements")
_ESTIMATES = _with_source(
    DELAY_ESTIMATES, _MOVEMENTS, "analytics_logged_delay_estimates"
)

HOURLY_KPI = LiveView(
    replace(
        AIRPORT_KPI.table,
        name="analytics_kappa_hourly_kpi",
        description="Movements, delay and weather risk per airport and hour, from the unified logs",
        columns=f"source string, {AIRPORT_KPI.table.columns}",
        partitioning=_partition_by_four_weeks("window_start"),
        key=("source", *_AIRPORT_HOUR_KEY),
    ),
    _build_hourly_kpi,
    inputs=(
        *[
            ViewInput(source, ahead=REST_OF_HOUR)
            for source in (_ESTIMATES, LOGGED_REPORTS, LOGGED_DEPARTURES)
        ],
        ViewInput(LOGGED_DAYS, back=DAY - 1),
    ),
    per="airport_code",
    lookup=lambda zone, _time_range: zone.airports,
)

HOURLY_KAPPA_TABLES = (
    *(LOGGED_POSITIONS, LOGGED_DEPARTURES, LOGGED_REPORTS, LOGGED_DAYS),
    *[view.table for view in (_MOVEMENTS, _ESTIMATES, HOURLY_KPI)],
)


def _split_events_by_table(batch_df: DataFrame) -> dict[TableSpec, DataFrame]:
    batch_df = batch_df.withColumn("airport_code", active_event_airport())
    is_live = col("source") == "live"
    parsed_payload = from_json(
        "payload", "callsign string, on_ground boolean, departure_delay_min int"
    )
    traffic = (
        filter_by_topic(batch_df, "flights")
        .withColumn("fields", parsed_payload)
        .select("*", "fields.*")
    )
    weather = filter_by_topic(batch_df, "weather").withColumn("risk", event_risk())
    return {
        LOGGED_POSITIONS: traffic.filter(is_live).select(
            "*", *alias_columns(icao24="entity_id", time_position="event_time")
        ),
        LOGGED_DEPARTURES: traffic.filter(~is_live),
        LOGGED_REPORTS: weather.filter(is_live),
        LOGGED_DAYS: weather.filter(~is_live),
    }


def start_hourly_kpi(
    flights: Topic,
    weather: Topic,
    zone: RawZone,
    folder: str,
    pace: TriggerPolicy = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start or resume maintaining ``HOURLY_KPI`` in ``folder``. Reads only the timetable and airports from ``zone``."""
    maintainer = IncrementalViewMaintainer(
        zone.spark, folder, f"{folder}/_hourly_kappa", [HOURLY_KPI], zone
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        maintainer.take_in(_split_events_by_table(batch_df), batch_id)

    return start_stream(
        zone.spark,
        {"flights": flights, "weather": weather},
        process_batch,
        maintainer.state_folder,
        pace,
    )


def compare_lambda_and_kappa(lambda_store: Store, kappa_store: Store) -> DataFrame:
    """Reconcile the stored live KPIs of both pipelines with a full outer join on airport and hour.

    ``status`` is ``lambda_only``, ``kappa_only``, ``equal`` or ``differs``.
    """
    kpis_by_pipeline = {
        "lambda": lambda_store.table(AIRPORT_KPI.table).read(),
        "kappa": kappa_store.table(HOURLY_KPI.table)
        .read()
        .filter(col("source") == "live")
        .drop("source"),
    }
    lambda_df, kappa_df = (
        df.withColumnsRenamed({name: f"{pipeline}_{name}" for name in _MEASURES})
        for pipeline, df in kpis_by_pipeline.items()
    )
    equality_checks = {
        name: col(f"lambda_{name}").eqNullSafe(col(f"kappa_{name}"))
        for name in _MEASURES
    }
    avg_delay_diff = F.abs(col("lambda_avg_delay_min") - col("kappa_avg_delay_min"))
    equality_checks["avg_delay_min"] |= is_true(avg_delay_diff <= _MEAN_TOLERANCE)
    status = (
        when(col("kappa_movements").isNull(), "lambda_only")
        .when(col("lambda_movements").isNull(), "kappa_only")
        .when(least(*equality_checks.values()), "equal")
        .otherwise("differs")
    )
    measure_columns = [
        f"{pipeline}_{name}" for name in _MEASURES for pipeline in kpis_by_pipeline
    ]
    return lambda_df.join(kappa_df, _AIRPORT_HOUR_KEY, "full").select(
        *_AIRPORT_HOUR_KEY, status.alias("status"), *measure_columns
    )
