"""The data catalog: every dataset and column with its type, source and update frequency."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from skyetl.cleaning.flights import CURATED_FLIGHTS, FLIGHT_HISTORY, SAMPLE_HISTORY
from skyetl.cleaning.messages import LIVE_POSITIONS, LIVE_REPORTS
from skyetl.cleaning.monthly import MONTHLY_HISTORY
from skyetl.cleaning.stations import STATION_HISTORY
from skyetl.learning.live_scoring import LIVE_SCORES
from skyetl.plans.dashboard import EXPORTS
from skyetl.plans.releases import AIRPORT_MONTHS, MONTHLY_FACTS
from skyetl.plans.star_schema import star_specs
from skyetl.quality.curation import CURATED_SAMPLE, CURATED_WEATHER
from skyetl.quality.glossary import get_column_description
from skyetl.quality.run_metrics import RUN_METRICS
from skyetl.schema import parse_column_types, empty_frame, literal_frame
from skyetl.sources.raw import DELAY_MONTHLY, RAW_DATASETS
from skyetl.sources.topics import KEYED_MESSAGE_COLUMNS
from skyetl.streaming.event_logs import FLIGHTS_ALL, ENRICHED_FLIGHT_EVENTS, WEATHER_ALL
from skyetl.streaming.hourly_kappa import HOURLY_KAPPA_TABLES
from skyetl.streaming.ingest import CURRENT_WEATHER
from skyetl.streaming.kappa import KAPPA_TABLES
from skyetl.streaming.monitoring import MONITOR_TABLES
from skyetl.streaming.publishing import KPI_TOPIC
from skyetl.streaming.serving import BATCH_VIEW, SPEED_VIEW
from skyetl.streaming.speed_layer import EVENT_COUNTS
from skyetl.streaming.unified_kpi import UNIFIED_TABLES
from skyetl.streaming.views import LIVE_VIEWS, LOCATED_POSITIONS, LOCATED_REPORTS

_CATALOG_ENTRY_SCHEMA = """
    dataset string, column_name string, ordinal int, data_type string, description string,
    source string, update_frequency string, layer string
"""

# Output table specs, keyed by producing job and update frequency.
_OUTPUTS = {
    ("historic load", "monthly"): (
        FLIGHT_HISTORY,
        CURATED_FLIGHTS,
        MONTHLY_HISTORY,
        SAMPLE_HISTORY,
    ),
    ("station load", "monthly"): (STATION_HISTORY,),
    ("release merge", "monthly"): (MONTHLY_FACTS, AIRPORT_MONTHS),
    ("curation", "per delivery"): (CURATED_WEATHER, CURATED_SAMPLE),
    ("live ingest", "continuous"): (
        LIVE_POSITIONS,
        LIVE_REPORTS,
        CURRENT_WEATHER,
        RUN_METRICS,
    ),
    ("speed layer", "continuous"): (
        LOCATED_POSITIONS,
        LOCATED_REPORTS,
        EVENT_COUNTS,
        *[view.table for view in (*LIVE_VIEWS, SPEED_VIEW)],
    ),
    ("batch layer", "daily"): (BATCH_VIEW, FLIGHTS_ALL, WEATHER_ALL),
    ("topic monitoring", "continuous"): MONITOR_TABLES,
    ("log replay", "continuous"): (
        *KAPPA_TABLES,
        *UNIFIED_TABLES,
        *HOURLY_KAPPA_TABLES,
        ENRICHED_FLIGHT_EVENTS,
    ),
    ("live scoring", "continuous"): (LIVE_SCORES,),
}

STORED_TABLES = {spec.name: spec for specs in _OUTPUTS.values() for spec in specs}

_ANALYTICS_PREFIXES = ("analytics_", "agg_", "dim_", "fact_")


@dataclass(frozen=True)
class _Dataset:
    name: str
    description: str
    types: Mapping[str, str]
    source: str
    frequency: str

    @property
    def layer(self) -> str:
        if self.name.startswith("raw_"):
            return "raw"
        return (
            "analytics"
            if self.name.startswith(_ANALYTICS_PREFIXES) or "kpi" in self.name
            else "curated"
        )

    def entries(self) -> Iterator[tuple]:
        for ordinal, (column, data_type) in enumerate(self.types.items(), start=1):
            description = get_column_description(column, self.description)
            yield self.name, column, ordinal, data_type, description, self.source, self.frequency, self.layer


def _iter_datasets(spark: SparkSession) -> Iterator[_Dataset]:
    for raw in RAW_DATASETS:
        yield _Dataset(
            f"raw_{raw.name}",
            raw.description,
            raw.types,
            raw.source,
            raw.update_frequency,
        )
    for (source, frequency), specs in _OUTPUTS.items():
        for spec in specs:
            yield _Dataset(
                spec.name,
                spec.description,
                parse_column_types(spec.columns),
                source,
                frequency,
            )

    for spec in star_specs(spark):
        yield _Dataset(
            spec.name,
            spec.description,
            parse_column_types(spec.columns),
            "schema build",
            "monthly",
        )
    monthly = empty_frame(spark, DELAY_MONTHLY.columns)
    for name, build in EXPORTS.items():
        yield _Dataset(
            name,
            "A CSV export for the dashboard",
            dict(build(monthly).dtypes),
            "KPI export",
            "monthly",
        )
    message_types = parse_column_types(KEYED_MESSAGE_COLUMNS)
    yield _Dataset(
        KPI_TOPIC,
        "The topic of live airport KPIs",
        message_types,
        "speed layer",
        "continuous",
    )


def _profile_completeness(name: str, df: DataFrame) -> DataFrame:
    null_counts = [(count("*") - count(column)).alias(column) for column in df.columns]
    counts = df.agg(
        lit(f"raw_{name}").alias("dataset"), count("*").alias("row_count"), *null_counts
    )
    return counts.unpivot(
        ["dataset", "row_count"], df.columns, "column_name", "null_count"
    )


def build_catalog(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build the catalog with one row per column of every raw, curated and analytics dataset.

    The raw zone is scanned once for ``row_count`` and ``null_count``; both are null for other layers.
    """
    counts = [
        _profile_completeness(dataset.name, dataset.read(spark, raw_folder))
        for dataset in RAW_DATASETS
    ]
    entries = [
        entry for dataset in _iter_datasets(spark) for entry in dataset.entries()
    ]
    return (
        literal_frame(spark, entries, _CATALOG_ENTRY_SCHEMA)
        .join(reduce(DataFrame.unionByName, counts), ["dataset", "column_name"], "left")
        .select(
            "dataset",
            "column_name",
            "ordinal",
            "data_type",
            "row_count",
            "null_count",
            "description",
            "source",
            "update_frequency",
            "layer",
        )
    )
