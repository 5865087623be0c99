"""Streaming jobs that decode topic messages and upsert them into keyed tables.

Batches are delivered at least once and every write is an upsert, so each key is stored once.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, width_bucket
from pyspark.sql.streaming import StreamingQuery

from skyetl.cleaning.messages import (
    LIVE_POSITIONS,
    LIVE_REPORTS,
    accepted,
    aircraft_events,
    weather_events,
)
from skyetl.sinks.keyed import UpsertReport
from skyetl.sinks.spec import Partitioning, TableSpec
from skyetl.sinks.stores import Store
from skyetl.sources.raw import RawDataset
from skyetl.sources.topics import Topic
from skyetl.streaming.runner import TriggerPolicy, first_batch_number, start_stream

log = logging.getLogger(__name__)

CURRENT_WEATHER = replace(
    LIVE_REPORTS,
    name="analytics_current_weather",
    description="The newest weather report of every place",
    partitioning=Partitioning(
        "part_band", lambda: width_bucket("lat", lit(-90), lit(90), 18)
    ),
    key=("lat", "lon"),
    version=("dt", *LIVE_REPORTS.version),
)


@dataclass(frozen=True)
class StoredBatch:
    """A written micro-batch, passed to listeners that collect metrics.

    ``batch_id`` is local to its checkpoint, while ``number`` increases across checkpoints.
    """

    job: str
    batch_id: int
    number: int
    messages: DataFrame
    topic: Topic
    checkpoint: str
    report: UpsertReport
    seconds: float


BatchListener = Callable[[StoredBatch], None]


@dataclass(frozen=True)
class IngestJob:
    """An ingestion job defined by its message decoder, keyed target table and default trigger policy."""

    decode: Callable[[DataFrame], DataFrame]
    table: TableSpec
    pace: TriggerPolicy

    def start(
        self,
        spark: SparkSession,
        topic: Topic,
        store: Store,
        state_folder: str,
        pace: TriggerPolicy | None = None,
        listener: BatchListener | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream, using a dedicated checkpoint under ``state_folder``."""
        name = self.table.name
        checkpoint = f"{state_folder}/{name}"

        def upsert_batch(messages: DataFrame, batch_number: int) -> None:
            start_time = time.monotonic()
            batch_id = batch_number - first_batch_number(spark, checkpoint)
            report = store.table(self.table).upsert(self.decode(messages))
            log.info(
                "%s batch %d: %d events, %d rejected",
                name,
                batch_id,
                report.rows_read,
                report.rows_rejected,
            )
            if listener:
                elapsed_seconds = time.monotonic() - start_time
                listener(
                    StoredBatch(
                        name,
                        batch_id,
                        batch_number,
                        messages,
                        topic,
                        checkpoint,
                        report,
                        elapsed_seconds,
                    )
                )

        return start_stream(
            spark, {"source": topic}, upsert_batch, checkpoint, pace or self.pace
        )


def _accepted_reports(messages: DataFrame) -> DataFrame:
    return accepted(weather_events(messages))


AIRCRAFT_INGEST = IngestJob(
    aircraft_events, LIVE_POSITIONS, TriggerPolicy(every_seconds=15)
)
WEATHER_INGEST = IngestJob(
    weather_events, LIVE_REPORTS, TriggerPolicy(every_seconds=30)
)
# Versions are ordered by report time first, so a late report never overwrites a newer one for the same location.
CURRENT_WEATHER_INGEST = IngestJob(
    _accepted_reports, CURRENT_WEATHER, WEATHER_INGEST.pace
)


def start_live_ingest(
    spark: SparkSession,
    aircraft: Topic,
    weather: Topic,
    store: Store,
    state_folder: str,
    pace: TriggerPolicy | None = None,
    listener: BatchListener | None = None,
) -> list[StreamingQuery]:
    """Start the aircraft and weather ingestion streams, which run concurrently."""
    return [
        job.start(spark, topic, store, state_folder, pace, listener)
        for job, topic in ((AIRCRAFT_INGEST, aircraft), (WEATHER_INGEST, weather))
    ]


def start_archive(
    spark: SparkSession,
    topic: Topic,
    dataset: RawDataset,
    raw_folder: str,
    pace: TriggerPolicy,
) -> StreamingQuery:
    """Archive unmodified messages to the raw zone exactly once, preserving them beyond the topic's retention."""
    messages = topic.stream(spark).select(*dataset.types, "topic_partition")
    writer = messages.writeStream.format("parquet").trigger(**pace.trigger())
    return writer.start(
        dataset.path(raw_folder),
        checkpointLocation=f"{raw_folder}/_archive/{dataset.name}",
    )


def live_table_status(store: Store) -> DataFrame:
    """Return the row count, distinct aircraft or location count, and time range of each live table."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        *entity_columns, time_column = spec.key
        return (
            store.table(spec)
            .read()
            .agg(
                lit(spec.name).alias("table_name"),
                count("*").alias("rows"),
                count_distinct(*entity_columns).alias("entities"),
                F.min(time_column).alias("first_time"),
                F.max(time_column).alias("last_time"),
            )
        )

    return summarize_table(LIVE_POSITIONS).unionByName(summarize_table(LIVE_REPORTS))


def aircraft_coverage(store: Store) -> DataFrame:
    """Return the stored position count and the first and last position timestamps for each aircraft."""
    return (
        store.table(LIVE_POSITIONS)
        .read()
        .groupBy("icao24")
        .agg(
            count("*").alias("positions"),
            F.min("time_position").alias("first_position"),
            F.max("time_position").alias("last_position"),
        )
    )
