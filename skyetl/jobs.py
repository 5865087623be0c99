"""Entry points for the main jobs. Each job records its run and its input and output row counts in the platform metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyetl.cleaning.zone import RawZone
from skyetl.functions.delays import DELAY_THRESHOLD_MIN
from skyetl.plans import loads, star_schema
from skyetl.quality.run_metrics import RunMetrics
from skyetl.sinks.stores import Store
from skyetl.sources.topics import Topic
from skyetl.streaming import kappa
from skyetl.streaming.runner import AVAILABLE_NOW, TriggerPolicy, await_all_termination
from skyetl.streaming.speed_layer import SpeedLayer
from skyetl.streaming.views import AIRPORT_KPI

REVISED_DELAY_THRESHOLD_MIN = 30


def _sum_columns(report: DataFrame, *columns: str) -> tuple[int, ...]:
    return tuple(report.agg(*map(F.sum, columns)).first())


def historic_load(
    spark: SparkSession, input_dir: str, store: Store, metrics: RunMetrics
) -> DataFrame:
    """Load the three historic files in ``input_dir`` and return the load report."""
    with metrics.run("historic_load") as run:
        report = loads.load_history(spark, input_dir, store, metrics.record_load)
        run.rows_read, run.rows_stored = _sum_columns(
            report, "rows_read", "rows_stored"
        )
    return report


def station_history_load(
    spark: SparkSession,
    input_dir: str,
    store: Store,
    metrics: RunMetrics,
    same_header: bool = False,
) -> DataFrame:
    """Load the station-year files in ``input_dir`` and return the load report."""
    with metrics.run("station_history_load") as run:
        report = loads.load_stations(
            spark, input_dir, store, same_header, metrics.record_load
        )
        run.rows_read, run.rows_stored = _sum_columns(
            report, "rows_read", "rows_stored"
        )
    return report


def run_star_schema_build(
    zone: RawZone, output_dir: str, metrics: RunMetrics, store: Store | None = None
) -> DataFrame:
    """Write and validate the star schema, publish it to ``store`` if provided, and return the audit report."""
    with metrics.run("star_schema_build") as run:
        audit = star_schema.build_star_schema(
            zone.delay_monthly, zone.flight_sample, output_dir, store
        )
        run.rows_read = zone.delay_monthly.count() + zone.flight_sample.count()
        (run.rows_stored,) = _sum_columns(audit, "row_count")
    return audit


def live_airport_kpi(
    layer: SpeedLayer,
    aircraft: Topic,
    weather: Topic,
    metrics: RunMetrics,
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> DataFrame:
    """Start or resume the speed layer, wait for it to terminate, and return its airport KPIs."""
    with metrics.run("live_airport_kpi") as run:
        await_all_termination(layer.start(aircraft, weather, metrics.watching(trigger)))
        run.rows_stored = layer.read(AIRPORT_KPI).count()
    return layer.read(AIRPORT_KPI)


def run_kappa_replay(
    spark: SparkSession,
    flights: Topic,
    output_dir: str,
    metrics: RunMetrics,
    revised_min: int = REVISED_DELAY_THRESHOLD_MIN,
) -> DataFrame:
    """Replay the flight log with the default and revised delay thresholds, and compare the resulting KPIs."""
    with metrics.run("kappa_replay") as run:
        versions = []
        for version, threshold in enumerate(
            (DELAY_THRESHOLD_MIN, revised_min), start=1
        ):
            replay = kappa.KpiReplay(
                spark, f"{output_dir}/v{version}", kappa.airport_delay_kpi(threshold)
            )
            await_all_termination(
                replay.start(flights, pace=metrics.watching(AVAILABLE_NOW))
            )
            versions.append(replay.read())
        run.rows_stored = versions[-1].count()
    return kappa.compare_versions(*versions)
