"""Functional metrics for the live topics.

Each monitor aggregates a micro-batch to a few rows and merges them into running totals, which apply
every batch exactly once. No monitor keeps per-message state or drops late messages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from skyetl.cleaning.messages import (
    ACCEPTED,
    accepted,
    aircraft_events,
    weather_events,
    with_parsed_json,
)
from skyetl.functions import alias_columns, all_not_null
from skyetl.functions.clock import HOUR, MINUTE, SECOND, floor_timestamp
from skyetl.functions.geo import is_valid_coordinate
from skyetl.operators.timeline import with_preceding_max
from skyetl.runtime import run_concurrently, staged
from skyetl.sinks.deltas import DeltaTable, RunningTotals
from skyetl.sinks.spec import by_day, streaming_table_spec, unpartitioned
from skyetl.sources.topics import Topic
from skyetl.streaming.runner import (
    AVAILABLE_NOW,
    TriggerPolicy,
    start_stream,
    filter_by_topic,
)

LATENCY_TARGET_SECONDS = 600
OUT_OF_ORDER_TOLERANCE_SECONDS = 600
CELL_DEGREES = 5

# Offsets are unique, so no block of the prefix scan holds more than about a million messages.
_OFFSET_BLOCK_SIZES = (2**20, 2**20)

REJECTED_EVENTS = streaming_table_spec(
    name="quarantine_events",
    description="Live events that could not be stored, with the reason",
    columns="""
        topic string, topic_partition int, msg_offset bigint, event_index bigint, reason string,
        payload string, received_at timestamp, batch_id bigint
    """,
    partitioning=by_day("received_at"),
    # Offsets reset when a topic is recreated; batch IDs never do.
    key=("batch_id", "topic", "topic_partition", "msg_offset", "event_index"),
)

EVENT_OUTCOMES = streaming_table_spec(
    name="analytics_event_outcomes",
    description="Live events per topic, accepted or by reason of rejection",
    columns="topic string, outcome string, events bigint",
    partitioning=unpartitioned(),
    key=("topic", "outcome"),
)

THROUGHPUT = streaming_table_spec(
    name="analytics_throughput",
    description="Messages, events and bytes per topic and minute",
    columns="""
        topic string, minute_start timestamp, messages bigint, events bigint, empty_messages bigint,
        payload_bytes bigint
    """,
    partitioning=by_day("minute_start"),
    key=("topic", "minute_start"),
)

LATENCY = streaming_table_spec(
    name="analytics_latency",
    description="Lag and disorder of messages per topic partition and hour",
    columns="""
        topic string, topic_partition int, hour_start timestamp, messages bigint, lag_sum double,
        max_lag_seconds double, over_goal bigint, out_of_order bigint
    """,
    partitioning=by_day("hour_start"),
    key=("topic", "topic_partition", "hour_start"),
)

LATEST_EVENT_TIMES = streaming_table_spec(
    name="analytics_newest_events",
    description="The newest event time, in epoch seconds, that each topic partition has carried",
    columns="topic string, topic_partition int, newest_event bigint",
    partitioning=unpartitioned(),
    key=("topic", "topic_partition"),
)

DENSITY = streaming_table_spec(
    name="analytics_traffic_density",
    description="Vectors and a sketch of the distinct aircraft per map cell and hour",
    columns="hour_start timestamp, cell_lat int, cell_lon int, vectors bigint, aircraft binary",
    partitioning=by_day("hour_start"),
    key=("hour_start", "cell_lat", "cell_lon"),
)


class Monitor(Protocol):
    """A metric maintained incrementally from batches of raw messages."""

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Update the metric with a batch. Reprocessing the same batch has no effect."""

    def read(self) -> DataFrame:
        """Return the metric over all batches processed so far."""


def _parse_events(batch: DataFrame, *columns: str) -> DataFrame:
    aircraft = aircraft_events(filter_by_topic(batch, "aircraft"))
    return aircraft.select(*columns).unionByName(
        weather_events(filter_by_topic(batch, "weather")).select(*columns)
    )


class RejectMonitor:
    """Counts events by outcome and quarantines rejected events, partitioned by arrival date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.quarantine = DeltaTable(spark, folder, REJECTED_EVENTS)
        self.totals = RunningTotals(spark, folder, EVENT_OUTCOMES)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the batch once, reducing accepted events to a count before staging."""
        is_rejected = col("outcome") != ACCEPTED
        detail_columns = (
            "topic_partition",
            "msg_offset",
            "event_index",
            "payload",
            "received_at",
        )
        event_counts = (
            _parse_events(batch, "topic", "outcome", *detail_columns)
            .groupBy(
                "topic",
                "outcome",
                *[when(is_rejected, col(name)).alias(name) for name in detail_columns],
            )
            .agg(count("*").alias("events"))
        )
        with staged(event_counts) as events:
            self.quarantine.apply(
                events.filter(is_rejected).withColumnRenamed("outcome", "reason"),
                batch_id,
            )
            self.totals.add(
                events.groupBy("topic", "outcome").agg(F.sum("events").alias("events")),
                batch_id,
            )
        self.quarantine.settle()

    def read(self) -> DataFrame:
        """Return event counts per topic and outcome."""
        return self.totals.read()


class ThroughputMonitor:
    """Counts messages, accepted events and bytes per topic and minute of arrival."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.totals = RunningTotals(spark, folder, THROUGHPUT)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Compute all counts in a single aggregation by counting each message at its first event."""
        is_first_event = col("event_index") == 0
        counts_per_minute = (
            _parse_events(
                batch,
                "topic",
                "received_at",
                "event_index",
                "outcome",
                "message_bytes",
                "message_accepted",
            )
            .groupBy(
                "topic", floor_timestamp("received_at", MINUTE).alias("minute_start")
            )
            .agg(
                *alias_columns(
                    messages=count_if(is_first_event),
                    events=count_if(col("outcome") == ACCEPTED),
                    empty_messages=count_if(is_first_event & ~col("message_accepted")),
                    payload_bytes=coalesce(
                        F.sum(when(is_first_event, col("message_bytes"))), lit(0)
                    ),
                )
            )
        )
        self.totals.add(counts_per_minute, batch_id)

    def read(self) -> DataFrame:
        """Return throughput counts per topic and minute."""
        return self.totals.read()


class LatencyMonitor:
    """Tracks arrival lag and out-of-order messages per topic partition.

    Batches must arrive in offset order; see ``topics.replay_in_offset_order``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.totals = RunningTotals(spark, folder, LATENCY)
        self.newest = RunningTotals(spark, folder, LATEST_EVENT_TIMES)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Measure lag and compare each message with the maximum preceding event time, across batches."""
        partition_key = ["topic", "topic_partition"]
        event_time = when(col("topic") == "aircraft", col("document.time")).otherwise(
            col("document.dt")
        )
        decoded = with_parsed_json(batch, "time: bigint, dt: bigint")
        message_times = decoded.select(
            *partition_key, "msg_offset", "received_at", event_time.alias("event_time")
        )
        message_times = message_times.fillna({"topic_partition": 0})
        self.newest.recover()
        previous_max_times = self.newest.read().withColumnRenamed(
            "newest_event", "before_batch"
        )
        event_seconds = col("event_time").cast("double")
        lag = (unix_micros("received_at") - event_seconds * SECOND) / SECOND
        out_of_order_seconds = (
            greatest("before_batch", "before_message") - event_seconds
        )
        with staged(message_times.filter(all_not_null("event_time"))) as messages:
            hourly_latency = (
                with_preceding_max(
                    messages,
                    partition_key,
                    "msg_offset",
                    "event_time",
                    _OFFSET_BLOCK_SIZES,
                    "before_message",
                )
                .join(previous_max_times, partition_key, "left")
                .groupBy(
                    *partition_key,
                    floor_timestamp("received_at", HOUR).alias("hour_start"),
                )
                .agg(
                    *alias_columns(
                        messages=count("*"),
                        lag_sum=F.sum(lag),
                        max_lag_seconds=F.max(lag),
                        over_goal=count_if(lag > LATENCY_TARGET_SECONDS),
                        out_of_order=count_if(
                            out_of_order_seconds > OUT_OF_ORDER_TOLERANCE_SECONDS
                        ),
                    )
                )
            )
            self.totals.add(hourly_latency, batch_id, folds={"max_lag_seconds": F.max})
            latest_event_times = messages.groupBy(*partition_key).agg(
                F.max("event_time").alias("newest_event")
            )
            self.newest.add(latest_event_times, batch_id, folds={"newest_event": F.max})

    def read(self) -> DataFrame:
        """Return lag statistics and out-of-order counts per topic and hour of arrival."""
        return (
            self.totals.read()
            .groupBy("topic", "hour_start")
            .agg(
                *alias_columns(
                    messages=F.sum("messages"),
                    avg_lag_seconds=F.sum("lag_sum") / F.sum("messages"),
                    max_lag_seconds=F.max("max_lag_seconds"),
                    over_goal=F.sum("over_goal"),
                    out_of_order=F.sum("out_of_order"),
                )
            )
        )


class DensityMonitor:
    """Estimates distinct aircraft per grid cell and hour with mergeable HyperLogLog sketches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.totals = RunningTotals(spark, folder, DENSITY)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Build sketches of the batch's aircraft and merge them into the stored sketches."""
        cell_lat, cell_lon = (
            (floor(col(name) / CELL_DEGREES) * CELL_DEGREES).cast("int")
            for name in ("latitude", "longitude")
        )
        cells = (
            accepted(aircraft_events(filter_by_topic(batch, "aircraft")))
            .filter(is_valid_coordinate("latitude", "longitude"))
            .groupBy(
                *alias_columns(
                    hour_start=floor_timestamp("time_position", HOUR),
                    cell_lat=cell_lat,
                    cell_lon=cell_lon,
                )
            )
            .agg(
                *alias_columns(
                    vectors=count("*"), aircraft=hll_sketch_agg(xxhash64("icao24"))
                )
            )
        )
        self.totals.add(cells, batch_id, folds={"aircraft": hll_union_agg})

    def read(self) -> DataFrame:
        """Return state vector and aircraft counts per hour and cell, plus hourly totals with null cell columns."""
        return (
            self.totals.read()
            .groupingSets([DENSITY.key, ["hour_start"]], *DENSITY.key)
            .agg(
                *alias_columns(
                    vectors=F.sum("vectors"),
                    aircraft=hll_sketch_estimate(hll_union_agg("aircraft")),
                )
            )
        )


MONITORS = (RejectMonitor, ThroughputMonitor, LatencyMonitor, DensityMonitor)
MONITOR_TABLES = (
    REJECTED_EVENTS,
    EVENT_OUTCOMES,
    THROUGHPUT,
    LATENCY,
    LATEST_EVENT_TIMES,
    DENSITY,
)


def start_monitors(
    spark: SparkSession,
    topics: Mapping[str, Topic],
    monitors: Sequence[Monitor],
    state_folder: str,
    trigger_policy: TriggerPolicy = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that updates the monitors from the ``aircraft`` and ``weather`` topics."""

    def update_monitors(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            {
                type(monitor).__name__: partial(monitor.add, batch, batch_id)
                for monitor in monitors
            },
        )

    return start_stream(spark, topics, update_monitors, state_folder, trigger_policy)
