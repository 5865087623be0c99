"""Incremental updates of the monthly history and its airport totals from new releases.

Sequence numbers restart with each release, so versions are ordered by ``release_no`` first. The
initial history is release 0. Only the month partitions affected by a release are rewritten.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from skyetl.cleaning.monthly import MONTHLY_KEY, filter_valid_monthly_keys, with_ratios
from skyetl.functions import alias_columns
from skyetl.runtime import staged
from skyetl.sinks.partitioned import PartitionedTable
from skyetl.sinks.spec import TableSpec, by_year_and_month
from skyetl.sinks.stores import Lake
from skyetl.sources.raw import DELAY_MONTHLY

MONTHLY_FACTS = TableSpec(
    name="curated_delay_monthly",
    description="The current version of every month, airport and carrier over all releases",
    columns=f"release_no bigint, first_release_no bigint, {DELAY_MONTHLY.columns}",
    partitioning=by_year_and_month(),
    key=MONTHLY_KEY,
    version=("release_no", "seq_no", "file_time"),
)

AIRPORT_MONTHS = TableSpec(
    name="analytics_airport_months",
    description="Flights and delay minutes per airport and month",
    columns="""
        airport string, year int, month int, total_flights double, delayed_flights double,
        total_delay_min double, weather_delay_min double
    """,
    partitioning=by_year_and_month(),
    key=("airport", "year", "month"),
)


def _store(records: DataFrame, release_no: int, lake: Lake) -> frozenset[int]:
    """Upsert a release, preserving the earliest ``first_release_no`` of each existing key."""
    table = lake.table(MONTHLY_FACTS)
    key_columns = list(MONTHLY_KEY)
    release_no_col = lit(release_no).cast("bigint")
    rows = filter_valid_monthly_keys(records).withColumns(
        {"release_no": release_no_col, "first_release_no": release_no_col}
    )
    # Within a release, the latest file takes precedence unless the records have sequence numbers.
    file_time = (
        when(col("seq_no").isNull(), col("file_time"))
        if "file_time" in rows.columns
        else lit(None)
    )
    rows = rows.withColumn("file_time", file_time.cast("bigint"))
    table.recover()
    if not table.exists():
        return table.upsert(rows).partitions
    with table.receive(rows) as delivery:
        existing = table.read(delivery.report.partitions).select(
            *key_columns, col("first_release_no").alias("known_since")
        )
        updates = delivery.rows.join(existing, key_columns, "left").withColumn(
            "first_release_no", least("known_since", release_no_col)
        )
        with staged(updates) as rows:
            return table.merge(replace(delivery, rows=rows)).partitions


def store_history(monthly: DataFrame, lake: Lake) -> frozenset[int]:
    """Store the monthly history with its source-provided ratios and return its months as yyyymm."""
    return _store(monthly, 0, lake)


def apply_release(release: DataFrame, release_no: int, lake: Lake) -> frozenset[int]:
    """Derive a raw release's ratios, upsert it into the history and return the affected months."""
    return _store(with_ratios(release), release_no, lake)


def merge_release(release: DataFrame, release_no: int, lake: Lake) -> DataFrame:
    """Apply a release and return the stored rows with a ``status``: kept, restated or new."""
    apply_release(release, release_no, lake)
    status = when(col("release_no") != release_no, "kept").when(
        col("first_release_no") < release_no, "restated"
    )
    return (
        lake.table(MONTHLY_FACTS)
        .read()
        .select(
            *MONTHLY_KEY,
            status.otherwise("new").alias("status"),
            "arr_flights",
            "arr_del15",
            "arr_delay",
            "weather_delay",
            "avg_arr_delay_min",
            "pct_arr_del15",
        )
    )


def refresh_airport_months(months: frozenset[int], lake: Lake) -> DataFrame:
    """Recompute airport totals for ``months`` and return all totals, flagging those months as ``refreshed``."""
    totals_table = PartitionedTable(lake.spark, lake.folder, AIRPORT_MONTHS)
    facts = lake.table(MONTHLY_FACTS).read(months)
    aggregations = alias_columns(
        total_flights=F.sum("arr_flights"),
        delayed_flights=F.sum("arr_del15"),
        total_delay_min=F.sum("arr_delay"),
        weather_delay_min=F.sum("weather_delay"),
    )
    totals_table.replace(facts.groupBy(*AIRPORT_MONTHS.key).agg(*aggregations), months)
    return totals_table.read().withColumn(
        "refreshed", AIRPORT_MONTHS.partitioning.number().isin(*months)
    )
