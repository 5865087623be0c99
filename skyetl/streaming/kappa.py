"""Kappa processing: historical KPIs computed solely from replayed logs.

A replay stores the versions of every flight, bucketed by id. Each batch looks up the previous versions
of its flights, retracts them from the running aggregates and adds the new versions. It then recomputes
the KPI rows for the airports and periods whose aggregates or weather changed. All replay state is stored
in one folder, so a rule change is rolled out by replaying into a new folder while the old one stays readable.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skyetl import files
from skyetl.cleaning.daily_weather import DAILY_KEY
from skyetl.functions import is_true, alias_columns, all_not_null
from skyetl.functions.delays import (
    is_delayed,
    mean_delay_from_aggregates,
    merge_delay_aggregates,
)
from skyetl.plans.daily_weather import with_weather
from skyetl.runtime import run_concurrently
from skyetl.sinks.deltas import DeltaTable, RunningTotals, semi_join_null_safe
from skyetl.sinks.spec import (
    TableSpec,
    by_bucket,
    by_month,
    derived_table_spec,
    streaming_table_spec,
    unpartitioned,
)
from skyetl.sources.topics import Topic
from skyetl.streaming.runner import (
    AVAILABLE_NOW,
    TriggerPolicy,
    start_stream,
    filter_by_topic,
)

DEFAULT_NUM_BUCKETS = 32
DELAY_AGGREGATES_SCHEMA = (
    "flights bigint, delayed_flights bigint, delay_sum bigint, delay_count bigint"
)

REPLAYED_FLIGHTS = TableSpec(
    name="curated_replayed_flights",
    description="The current version of every flight that a replay has seen",
    columns="""
        flight_id string, origin_airport string, dest_airport string, flight_date date,
        arrival_delay_min int
    """,
    partitioning=by_bucket("flight_id", DEFAULT_NUM_BUCKETS),
    key=("flight_id",),
    version=("seq_no", "batch_id"),
    deltas=True,
)

REPLAYED_WEATHER = TableSpec(
    name="curated_replayed_weather",
    description="The current storm flag of every airport day that a replay has seen",
    columns="airport_code string, date date, storm_flag int",
    partitioning=by_month("date"),
    key=DAILY_KEY,
    version=("seq_no", "batch_id"),
    deltas=True,
)

ROUTE_DAY_AGGREGATES = streaming_table_spec(
    name="analytics_route_day_tallies",
    description="Running sums of flights and delays per route and day",
    columns=f"origin_airport string, dest_airport string, flight_date date, {DELAY_AGGREGATES_SCHEMA}",
    partitioning=by_month("flight_date"),
    key=("origin_airport", "dest_airport", "flight_date"),
)

ROUTE_WEATHER_MONTHS = derived_table_spec(
    name="analytics_route_weather_months",
    description="Delays and storm exposure per route and month",
    columns="""
        origin_airport string, dest_airport string, month_start date, flights bigint,
        delayed_flights bigint, avg_arrival_delay double, storm_flights bigint, storm_delayed bigint
    """,
    partitioning=by_month("month_start"),
    key=("origin_airport", "dest_airport", "month_start"),
)

_AIRPORT_TOTALS = {
    "columns": "origin_airport string, flights bigint, delayed_flights bigint",
    "partitioning": unpartitioned(),
    "key": ("origin_airport",),
}
AIRPORT_AGGREGATES = streaming_table_spec(
    name="analytics_airport_tallies",
    description="Running sums of flights per airport",
    **_AIRPORT_TOTALS,
)
AIRPORT_DELAYS = derived_table_spec(
    name="analytics_airport_delays",
    description="Flights and delayed flights per airport under one delay rule",
    **_AIRPORT_TOTALS,
)

KAPPA_TABLES = (
    REPLAYED_FLIGHTS,
    REPLAYED_WEATHER,
    ROUTE_DAY_AGGREGATES,
    ROUTE_WEATHER_MONTHS,
    AIRPORT_AGGREGATES,
    AIRPORT_DELAYS,
)


@dataclass(frozen=True)
class LogStateSpec:
    """The keyed state table for a replayed log, and the function that decodes log records into its rows."""

    table: TableSpec
    decode: Callable[[DataFrame], DataFrame] = lambda records: records


@dataclass(frozen=True)
class AggregateKpi:
    """A KPI table that ``build`` computes from the weather and the flight aggregates in ``tallies``.

    ``tally`` adds the aggregate columns to each flight. ``table``, ``tallies`` and the weather table
    all have the airport as their first key column and share the same partitions. Each KPI row depends
    only on input rows from the same airport and partition.
    """

    table: TableSpec
    build: Callable[[DataFrame, DataFrame], DataFrame]
    tallies: TableSpec
    tally: Callable[[DataFrame], DataFrame]
    flights: LogStateSpec = LogStateSpec(REPLAYED_FLIGHTS)
    weather: LogStateSpec = LogStateSpec(REPLAYED_WEATHER)

    @property
    def measures(self) -> list[str]:
        """The summed (non-key) columns of the aggregate table."""
        return [name for name in self.tallies.names if name not in self.tallies.key]

    def sums(self, flights: DataFrame, sign: Column) -> DataFrame:
        """Sum each measure times ``sign`` per aggregate key, skipping flights with a null key column."""
        signed_sums = [
            coalesce(F.sum(sign * col(name).cast("bigint")), lit(0)).alias(name)
            for name in self.measures
        ]
        return (
            self.tally(flights)
            .filter(all_not_null(*self.tallies.key))
            .groupBy(*self.tallies.key)
            .agg(*signed_sums)
        )


def tally_delays(flights: DataFrame, **rule: int) -> DataFrame:
    """Add the ``DELAY_AGGREGATES_SCHEMA`` measures to each flight; ``rule`` may set the ``is_delayed`` threshold."""
    delay = col("arrival_delay_min")
    measures = {
        "delayed_flights": is_true(is_delayed(**rule)),
        "delay_sum": delay,
        "delay_count": delay.isNotNull(),
    }
    return flights.withColumns({"flights": lit(1), **measures})


def _build_route_weather_months(days: DataFrame, weather: DataFrame) -> DataFrame:
    storm_flights, storm_delayed = (
        F.sum(when(col("storm_flag") == 1, col(name)).otherwise(0))
        for name in ("flights", "delayed_flights")
    )
    return (
        with_weather(days, weather, "storm_flag")
        .groupBy(
            "origin_airport",
            "dest_airport",
            trunc("flight_date", "month").alias("month_start"),
        )
        .agg(
            *merge_delay_aggregates(),
            *alias_columns(storm_flights=storm_flights, storm_delayed=storm_delayed),
        )
        .withColumn("avg_arrival_delay", mean_delay_from_aggregates())
    )


ROUTE_WEATHER_KPI = AggregateKpi(
    ROUTE_WEATHER_MONTHS,
    _build_route_weather_months,
    ROUTE_DAY_AGGREGATES,
    tally_delays,
)


def airport_delay_kpi(delay_threshold_min: int) -> AggregateKpi:
    """Define a KPI that counts flights per airport delayed by at least ``delay_threshold_min`` minutes."""
    add_measures = partial(tally_delays, threshold=delay_threshold_min)
    return AggregateKpi(
        AIRPORT_DELAYS,
        lambda aggregates, _weather: aggregates,
        AIRPORT_AGGREGATES,
        add_measures,
    )


class KpiReplay:
    """A replay of one KPI version, with its state and checkpoint stored under ``folder``.

    Each batch scans the buckets that contain its flights, so use more ``buckets`` for a long history.
    The bucket count is fixed once the replay has started.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        kpi: AggregateKpi,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ) -> None:
        self.spark = spark
        self.kpi = kpi
        self._state = f"{folder}/_replay"
        self._buckets = int(files.read_text(spark, f"{self._state}/buckets") or buckets)
        flights_spec = kpi.flights.table
        if flights_spec is REPLAYED_FLIGHTS:
            flights_spec = replace(
                flights_spec, partitioning=by_bucket("flight_id", self._buckets)
            )
        self.flights = DeltaTable(spark, folder, flights_spec)
        self.weather = DeltaTable(spark, folder, kpi.weather.table)
        self.tallies = RunningTotals(spark, folder, kpi.tallies)
        self.table = DeltaTable(spark, folder, kpi.table)

    def start(
        self,
        flights: Topic,
        weather: Topic | None = None,
        pace: TriggerPolicy = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start or resume the replay from the KPI's input logs."""
        if not self.flights.exists():
            files.write_text(self.spark, f"{self._state}/buckets", str(self._buckets))
        topics = {"flights": flights, **({"weather": weather} if weather else {})}
        return start_stream(
            self.spark, topics, partial(self._apply, topics), self._state, pace
        )

    def read(self) -> DataFrame:
        """Return the KPI as of the last completed batch."""
        return self.table.read()

    def _apply(
        self, topic_names: Collection[str], batch: DataFrame, batch_id: int
    ) -> None:
        def write_versions(
            topic: str, state_spec: LogStateSpec, table: DeltaTable
        ) -> frozenset[int]:
            rows = state_spec.decode(filter_by_topic(batch, topic)).withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            )
            return table.add_versions(rows).partitions

        def update_flight_aggregates() -> frozenset[int]:
            changelog = self._moves(
                batch_id, write_versions("flights", self.kpi.flights, self.flights)
            )
            return self.tallies.add(self.kpi.sums(changelog, col("sign")), batch_id)

        jobs = {
            "flights": update_flight_aggregates,
            "weather": partial(
                write_versions, "weather", self.kpi.weather, self.weather
            ),
        }
        written_partitions = run_concurrently(
            self.spark, {name: jobs[name] for name in topic_names}
        )
        self._revise(batch_id, frozenset().union(*written_partitions.values()))
        for table in (self.flights, self.weather, self.table):
            table.settle()

    def _moves(self, batch_id: int, partitions: Collection[int]) -> DataFrame:
        """Return the batch's flight changelog: current versions with ``sign`` 1, pre-batch versions with -1."""
        spec = self.flights.spec
        affected_flights = self.flights.touched_by(
            batch_id, partitions, spec.stored_names
        )
        if not self.flights.unsettled(partitions):
            # Each flight has only one version, as in the first batch, which may contain the entire log.
            return affected_flights.select(lit(1).alias("sign"), *spec.names)
        flight = struct(*spec.names)
        version = struct(*spec.version)
        current = max_by(flight, version)
        previous = max_by(flight, when(col("batch_id") < batch_id, version))
        return (
            affected_flights.groupBy(*spec.key)
            .agg(create_map(lit(1), current, lit(-1), previous).alias("versions"))
            .select(explode("versions").alias("sign", "flight"))
            .filter(all_not_null("flight"))
            .select("sign", "flight.*")
        )

    def _revise(self, batch_id: int, partitions: Collection[int]) -> None:
        def with_group_key(df: DataFrame, spec: TableSpec) -> DataFrame:
            return df.withColumns(
                {"_airport": col(spec.key[0]), "_period": spec.partitioning.number()}
            )

        def get_affected_groups(table: DeltaTable) -> DataFrame:
            return with_group_key(
                table.touched_by(batch_id, partitions, table.spec.key), table.spec
            ).select(*group_key)

        def read_affected_rows(table: DeltaTable) -> DataFrame:
            return semi_join_null_safe(
                with_group_key(table.read(partitions), table.spec),
                affected_groups,
                group_key,
            ).drop(*group_key)

        self.table.recover()
        group_key = ("_airport", "_period")
        affected_groups = (
            get_affected_groups(self.tallies)
            .unionByName(get_affected_groups(self.weather))
            .distinct()
        )
        has_flights = greatest(*[col(name) != 0 for name in self.kpi.measures])
        kpi_rows = self.kpi.build(
            read_affected_rows(self.tallies).filter(has_flights),
            read_affected_rows(self.weather),
        )
        self.table.apply(
            self.table.changes(kpi_rows, read_affected_rows(self.table)), batch_id
        )


def compare_versions(v1_df: DataFrame, v2_df: DataFrame) -> DataFrame:
    """Join two stored versions of ``airport_delay_kpi`` on airport for side-by-side comparison."""
    v1_df, v2_df = (
        version.toDF("origin_airport", f"flights_{suffix}", f"delayed_{suffix}")
        for version, suffix in ((v1_df, "v1"), (v2_df, "v2"))
    )
    joined = v1_df.join(v2_df, "origin_airport", "full")
    return joined.select(
        "origin_airport", "flights_v1", "flights_v2", "delayed_v1", "delayed_v2"
    ).fillna(0)
