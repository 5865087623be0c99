"""Data quality and governance reports. Each takes a SparkSession and the raw zone location."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyetl.cleaning.zone import Source, resolve_raw_zone
from skyetl.plans.loads import FLIGHT_LOAD, STATION_LOAD
from skyetl.quality import catalog, curation, profiles, rules
from skyetl.quality.run_metrics import RunMetrics
from skyetl.runtime import new_scratch_path, run_concurrently
from skyetl.sinks.partitioned import store_whole
from skyetl.sinks.stores import Lake
from skyetl.sources.raw import AIRCRAFT_MESSAGES, WEATHER_MESSAGES
from skyetl.sources.topics import FileTopic
from skyetl.streaming.ingest import start_live_ingest
from skyetl.streaming.runner import AVAILABLE_NOW, await_all_termination

_HISTORY_DELIVERY_LABEL = "history"


def flight_sample_curate(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine invalid sample flights and write the valid ones, enriched with names and UTC timestamps."""
    zone = resolve_raw_zone(spark, source)
    lake = Lake(spark, new_scratch_path(spark, "curated"))
    return curation.curate_flight_sample(
        zone.flight_sample, zone.airports, lake, _HISTORY_DELIVERY_LABEL
    ).table


def historic_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine and return the records that the batch loads reject for having no valid key."""
    datasets = resolve_raw_zone(spark, source).tables(rules.KEY_RULES)
    return curation.quarantine_keyless_records(
        datasets,
        Lake(spark, new_scratch_path(spark, "rejects")),
        _HISTORY_DELIVERY_LABEL,
    )


def quality_rule_report(spark: SparkSession, source: Source) -> DataFrame:
    """Write valid and invalid row counts per dataset and rule."""
    datasets = resolve_raw_zone(spark, source).tables(rules.QUALITY_RULES)
    return store_whole(
        rules.build_rule_report(datasets), new_scratch_path(spark, "quality-report")
    )


def station_value_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the values that numeric cleaning keeps or discards, per station and measurement."""
    return profiles.station_value_profile(
        resolve_raw_zone(spark, source).station_hourly
    )


def cause_minutes_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count true zeros versus missing and unparseable delay minutes, per airline and cause."""
    return profiles.cause_minutes_audit(resolve_raw_zone(spark, source).flight_records)


def station_reporting_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps of more than three hours between a station's reports."""
    return profiles.reporting_gaps(resolve_raw_zone(spark, source).station_reports)


def weather_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the days missing from the daily weather, per airport and year."""
    zone = resolve_raw_zone(spark, source)
    return profiles.weather_coverage(zone.delay_monthly, zone.weather_daily)


def orphan_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Find codes in the flight fact table that have no matching dimension row."""
    zone = resolve_raw_zone(spark, source)
    return profiles.orphan_codes(zone.flights, zone.delay_monthly)


def live_weather_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the live weather feed against the daily history."""
    zone = resolve_raw_zone(spark, source)
    return profiles.validate_live_weather(
        zone.live_reports, zone.weather, zone.airports
    )


def data_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Write the data catalog for all layers and return its raw zone entries."""
    catalog_df = store_whole(
        catalog.build_catalog(spark, resolve_raw_zone(spark, source).folder),
        new_scratch_path(spark, "catalog"),
    )
    return catalog_df.filter(col("layer") == "raw").drop("layer")


def platform_run_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Run the flight and station loads and both streams, and return the recorded metrics."""
    lake = Lake(spark, new_scratch_path(spark, "platform"))
    metrics = RunMetrics(spark, lake.folder)
    raw_folder = resolve_raw_zone(spark, source).folder
    topics = [
        FileTopic.replaying(dataset, raw_folder)
        for dataset in (AIRCRAFT_MESSAGES, WEATHER_MESSAGES)
    ]

    def run_streams() -> None:
        await_all_termination(
            *start_live_ingest(
                spark,
                *topics,
                lake,
                f"{lake.folder}/_state",
                AVAILABLE_NOW,
                metrics.record_batch,
            )
        )

    load_jobs = {
        load.table.name: partial(
            load.upsert, load.dataset.read(spark, raw_folder), lake, metrics.record_load
        )
        for load in (FLIGHT_LOAD, STATION_LOAD)
    }
    run_concurrently(spark, {**load_jobs, "streams": run_streams})
    return metrics.table.read()
