"""Delivery validation: upsert valid rows into curated tables and quarantine invalid rows with a reason.

Raw copies and quarantined rows are partitioned by ``delivery``, a caller-supplied label. Reprocessing
a delivery overwrites only its own partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from skyetl.cleaning.daily_weather import DAILY_KEY
from skyetl.functions import first_matching_label, alias_columns, all_not_null
from skyetl.functions.clock import to_instant
from skyetl.functions.weather import daily_risk, risk_level, normalize_conditions
from skyetl.quality.rules import (
    KEY_RULES,
    FailureConditions,
    daily_weather_faults,
    sample_faults,
)
from skyetl.runtime import run_concurrently
from skyetl.sinks.partitioned import store_whole
from skyetl.sinks.spec import TableSpec, by_month
from skyetl.sinks.stores import Lake
from skyetl.sources.csv_files import read_csv
from skyetl.sources.raw import FLIGHT_SAMPLE, WEATHER_DAILY

log = logging.getLogger(__name__)

CURATED_WEATHER = TableSpec(
    name="curated_weather_daily",
    description="Valid daily airport weather with a risk level",
    columns="""
        airport_code string, date date, temperature_c double, wind_speed_kt double,
        wind_direction_deg int, visibility_km double, precip_mm double, storm_flag int,
        conditions string, risk_level string
    """,
    partitioning=by_month("date"),
    key=DAILY_KEY,
    version=("seq_no",),
    delivered_at="file_time",
)

CURATED_SAMPLE = TableSpec(
    name="curated_flight_sample",
    description="Valid sample flights with airport names and their departure in UTC",
    columns="""
        flight_id string, airline string, origin_airport string, origin_name string,
        dest_airport string, dest_name string, flight_date date, departure_utc timestamp,
        departure_delay_min int, arrival_delay_min int, delay_cause string
    """,
    partitioning=by_month("flight_date"),
    key=("flight_id",),
    version=("seq_no",),
    delivered_at="file_time",
    keys_move=True,
)


class RowCountMismatchError(RuntimeError):
    """Raised when the accepted and quarantined row counts do not sum to the input row count."""


@dataclass(frozen=True)
class CurationResult:
    """The stored curated table and the delivery's accepted and rejected row counts."""

    table: DataFrame
    accepted: int
    rejected: int


def filter_valid_rows(
    rows: DataFrame, failure_conditions: FailureConditions
) -> DataFrame:
    """Return the rows that match none of the failure conditions."""
    return rows.filter(first_matching_label(failure_conditions).isNull())


def quarantine(
    rows: DataFrame,
    failure_conditions: FailureConditions,
    folder: str,
    dataset: str,
    delivery: str,
) -> DataFrame:
    """Write invalid rows to quarantine unchanged, with the first failed rule as ``reason``, and return them."""
    rejected = rows.withColumn(
        "reason", first_matching_label(failure_conditions)
    ).filter(all_not_null("reason"))
    return store_whole(
        rejected.hint("rebalance"), f"{folder}/quarantine_{dataset}/delivery={delivery}"
    )


def _curate(
    accepted: DataFrame,
    spec: TableSpec,
    lake: Lake,
    write_quarantine: Callable[[], DataFrame],
) -> CurationResult:
    table = lake.table(spec)
    counts = run_concurrently(
        lake.spark,
        {
            "accepted": lambda: table.upsert(accepted).rows_read,
            "rejected": lambda: write_quarantine().count(),
        },
    )
    log.info(
        "%s: %d rows accepted, %d rejected",
        spec.name,
        counts["accepted"],
        counts["rejected"],
    )
    return CurationResult(table.read(), **counts)


def curate_daily_weather(path: str, lake: Lake, delivery: str) -> CurationResult:
    """Store a raw copy of a daily weather CSV file and upsert its valid rows into the curated table."""
    source = read_csv(lake.spark, path, WEATHER_DAILY)
    raw = store_whole(
        source, f"{lake.folder}/raw_{WEATHER_DAILY.name}/delivery={delivery}"
    )
    failure_conditions = daily_weather_faults()
    enriched = filter_valid_rows(raw, failure_conditions).withColumns(
        {
            "conditions": normalize_conditions("conditions"),
            "risk_level": risk_level(daily_risk()),
        }
    )
    write_quarantine = partial(
        quarantine, raw, failure_conditions, lake.folder, WEATHER_DAILY.name, delivery
    )
    return _curate(enriched, CURATED_WEATHER, lake, write_quarantine)


def curate_flight_sample(
    sample: DataFrame, airports: DataFrame, lake: Lake, delivery: str
) -> CurationResult:
    """Upsert valid sample flights into the curated table; an invalid update leaves the existing row unchanged."""
    failure_conditions = sample_faults()
    origins = airports.select(
        *alias_columns(origin_airport="airport_code", origin_name="airport_name"),
        "utc_offset_min",
    )
    destinations = airports.select(
        *alias_columns(dest_airport="airport_code", dest_name="airport_name")
    )
    enriched = (
        filter_valid_rows(sample, failure_conditions)
        .join(origins, "origin_airport", "left")
        .join(destinations, "dest_airport", "left")
        .withColumn(
            "departure_utc", to_instant("scheduled_departure", "utc_offset_min")
        )
    )
    write_quarantine = partial(
        quarantine,
        sample,
        failure_conditions,
        lake.folder,
        FLIGHT_SAMPLE.name,
        delivery,
    )
    return _curate(enriched, CURATED_SAMPLE, lake, write_quarantine)


def _quarantine_keyless(
    dataset: str, records: DataFrame, folder: str, delivery: str
) -> DataFrame:
    failure_conditions = KEY_RULES[dataset]()
    rejected = quarantine(
        records, failure_conditions, folder, f"{dataset}_keys", delivery
    )
    total, accepted = records.agg(
        count("*"), count_if(first_matching_label(failure_conditions).isNull())
    ).first()
    if missing := total - accepted - rejected.count():
        raise RowCountMismatchError(
            f"{missing} rows of {dataset} are neither accepted nor in quarantine"
        )
    return rejected.groupBy(lit(dataset).alias("dataset"), "seq_no", "reason").agg(
        count("*").alias("copies")
    )


def quarantine_keyless_records(
    datasets: Mapping[str, DataFrame], lake: Lake, delivery: str
) -> DataFrame:
    """Quarantine the raw records that the load jobs drop for missing keys, and return a summary of them."""
    jobs = {
        name: partial(_quarantine_keyless, name, rows, lake.folder, delivery)
        for name, rows in datasets.items()
    }
    return reduce(DataFrame.unionByName, run_concurrently(lake.spark, jobs).values())
