"""Unified access to a raw zone's tables and their cleaned versions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyetl.cleaning.daily_weather import get_latest_daily_weather
from skyetl.cleaning.flights import (
    SAMPLE_HISTORY,
    get_latest_flights,
    get_latest_flights_from_history,
)
from skyetl.cleaning.messages import (
    LIVE_POSITIONS,
    LIVE_REPORTS,
    build_positions_snapshot,
    build_reports_snapshot,
)
from skyetl.cleaning.monthly import MONTHLY_HISTORY, get_latest_monthly_facts
from skyetl.cleaning.stations import (
    STATION_HISTORY,
    parse_valid_reports,
    station_observations,
)
from skyetl.sinks.partitioned import PartitionedTable
from skyetl.sinks.spec import TableSpec
from skyetl.sinks.stores import Lake
from skyetl.sources import raw


def _dataset_property(dataset: raw.RawDataset) -> property:
    return property(
        lambda zone: dataset.read(zone.spark, zone.folder), doc=dataset.description
    )


@dataclass(frozen=True)
class RawZone:
    """Lazy DataFrames over the raw zone in ``folder``; nothing is read until a job needs it.

    If ``lake`` is set, cleaned rows are read from its history and live tables where those have been
    loaded, instead of being recomputed from the raw data.
    """

    spark: SparkSession
    folder: str
    lake: str | None = None

    station_hourly = _dataset_property(raw.STATION_HOURLY)
    flight_records = _dataset_property(raw.FLIGHT_RECORDS)
    flight_sample = _dataset_property(raw.FLIGHT_SAMPLE)
    delay_monthly = _dataset_property(raw.DELAY_MONTHLY)
    cause_release = _dataset_property(raw.CAUSE_RELEASE)
    weather_daily = _dataset_property(raw.WEATHER_DAILY)
    aircraft_messages = _dataset_property(raw.AIRCRAFT_MESSAGES)
    weather_messages = _dataset_property(raw.WEATHER_MESSAGES)
    timetable = _dataset_property(raw.TIMETABLE)
    airports = _dataset_property(raw.AIRPORTS)

    def tables(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Return the requested raw tables, keyed by name."""
        return {
            dataset.name: dataset.read(self.spark, self.folder)
            for dataset in raw.RAW_DATASETS
            if dataset.name in names
        }

    def loaded(self, spec: TableSpec) -> PartitionedTable | None:
        """Return the lake table for ``spec``, or None if there is no lake or the table does not exist."""
        table = Lake(self.spark, self.lake).table(spec) if self.lake else None
        return table if table and table.exists() else None

    @property
    def flights(self) -> DataFrame:
        """The latest version of each sample flight."""
        table = self.loaded(SAMPLE_HISTORY)
        return (
            get_latest_flights_from_history(table.read_versioned())
            if table
            else get_latest_flights(self.flight_sample)
        )

    @property
    def facts(self) -> DataFrame:
        """The latest record per month, airport and carrier. The lake load accepts only four-digit years."""
        table = self.loaded(MONTHLY_HISTORY)
        return (
            table.read_versioned().select(*raw.DELAY_MONTHLY.types)
            if table
            else get_latest_monthly_facts(self.delay_monthly)
        )

    @property
    def weather(self) -> DataFrame:
        """The latest weather record per airport and date."""
        return get_latest_daily_weather(self.weather_daily)

    @property
    def station_reports(self) -> DataFrame:
        """Parsed station reports, including any older versions still retained."""
        table = self.loaded(STATION_HISTORY)
        return (
            table.read_versioned()
            if table
            else parse_valid_reports(self.station_hourly)
        )

    @property
    def observations(self) -> DataFrame:
        """The latest version of each station report."""
        table = self.loaded(STATION_HISTORY)
        return (
            table.read_versioned()
            if table
            else station_observations(self.station_hourly)
        )

    @property
    def positions(self) -> DataFrame:
        """The latest version of each aircraft position."""
        table = self.loaded(LIVE_POSITIONS)
        return (
            table.read_versioned()
            if table
            else build_positions_snapshot(self.aircraft_messages)
        )

    @property
    def live_reports(self) -> DataFrame:
        """The latest version of each live weather report."""
        table = self.loaded(LIVE_REPORTS)
        return (
            table.read_versioned()
            if table
            else build_reports_snapshot(self.weather_messages)
        )


# Input to a report: a raw zone path, or a RawZone optionally backed by a lake.
Source = str | RawZone


def resolve_raw_zone(spark: SparkSession, source: Source) -> RawZone:
    """Return ``source`` if it is already a ``RawZone``; otherwise create one from the path."""
    return source if isinstance(source, RawZone) else RawZone(spark, source)
