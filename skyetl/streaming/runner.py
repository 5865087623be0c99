"""Micro-batch job execution: triggers, checkpoints, retries and awaiting termination."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from time import monotonic, sleep, time_ns

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from skyetl import files
from skyetl.sources.topics import Topic

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class BatchAttempt:
    """A single attempt to process a micro-batch, reported to the metrics listener."""

    checkpoint: str
    number: int
    messages: DataFrame
    seconds: float
    error: Exception | None = None


@dataclass(frozen=True)
class TriggerPolicy:
    """The trigger interval, retry settings and attempt listener for a stream.

    Without ``every_seconds``, the job processes all available data and then stops.
    """

    every_seconds: float | None = None
    attempts: int = 5
    pause_seconds: float = 5.0
    listener: Callable[[BatchAttempt], None] | None = None

    def trigger(self) -> dict[str, object]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.every_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{round(self.every_seconds * 1000)} milliseconds"}


AVAILABLE_NOW = TriggerPolicy()


def with_retries(handler: BatchHandler, trigger_policy: TriggerPolicy) -> BatchHandler:
    """Wrap ``handler`` to skip empty batches and retry failed ones; exhausting the retries stops the stream."""

    def retrying_handler(batch: DataFrame, batch_id: int) -> None:
        for attempts_left in reversed(range(trigger_policy.attempts)):
            try:
                if not batch.isEmpty():
                    handler(batch, batch_id)
                return
            except Exception:
                if not attempts_left:
                    raise
                log.warning(
                    "Batch %d failed, %d attempts left",
                    batch_id,
                    attempts_left,
                    exc_info=True,
                )
                sleep(trigger_policy.pause_seconds)

    return retrying_handler


def _with_cached_batches(handler: BatchHandler) -> BatchHandler:
    def caching_handler(batch: DataFrame, batch_id: int) -> None:
        try:
            handler(batch.persist(), batch_id)
        finally:
            batch.unpersist()

    return caching_handler


def _with_attempt_listener(
    handler: BatchHandler, state_folder: str, listener: Callable[[BatchAttempt], None]
) -> BatchHandler:
    def reporting_handler(batch: DataFrame, batch_id: int) -> None:
        start_time = monotonic()
        try:
            handler(batch, batch_id)
        except Exception as error:
            listener(
                BatchAttempt(
                    state_folder, batch_id, batch, monotonic() - start_time, error
                )
            )
            raise
        listener(BatchAttempt(state_folder, batch_id, batch, monotonic() - start_time))

    return reporting_handler


def first_batch_number(spark: SparkSession, state_folder: str) -> int:
    """Return the ID that ``start_stream`` assigns to the first batch of a checkpoint."""
    return int(files.read_text(spark, f"{state_folder}/started") or 0)


def start_stream(
    spark: SparkSession,
    topics: Mapping[str, Topic],
    handler: BatchHandler,
    state_folder: str,
    trigger_policy: TriggerPolicy,
) -> StreamingQuery:
    """Start one stream over the union of the topics, with each row's topic name in the ``topic`` column.

    The checkpoint is stored under ``state_folder``, and a restart resumes from it. A batch can be
    delivered twice, so ``handler`` must be idempotent. If the topics start at ``latest``,
    the first run commits their backlog to the checkpoint without reading it.

    Spark numbers each checkpoint's batches from 0. The IDs passed to ``handler`` are offset by the first
    start time in epoch microseconds, so they keep increasing when a new checkpoint writes to existing tables.
    """
    start_positions = {topic.start for topic in topics.values()}
    if len(start_positions) != 1:
        raise ValueError("A stream needs topics that all start at the same end.")
    streams = [
        topic.stream(spark).withColumn("topic", lit(name))
        for name, topic in sorted(topics.items())
    ]
    merged = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )

    def start_query(
        batch_handler: BatchHandler, policy: TriggerPolicy
    ) -> StreamingQuery:
        writer = merged.writeStream.foreachBatch(batch_handler).trigger(
            **policy.trigger()
        )
        return writer.start(checkpointLocation=f"{state_folder}/progress")

    if not files.exists(spark, f"{state_folder}/started"):
        if start_positions == {"latest"}:
            await_all_termination(
                start_query(lambda _batch, _batch_id: None, AVAILABLE_NOW)
            )
        files.write_text(spark, f"{state_folder}/started", str(time_ns() // 1000))
    if trigger_policy.listener:
        handler = _with_attempt_listener(handler, state_folder, trigger_policy.listener)
    # Each topic's job scans the whole batch, so cache live batches. Catch-up batches are not
    # cached because they may contain the entire log.
    if len(topics) > 1 and trigger_policy.every_seconds is not None:
        handler = _with_cached_batches(handler)
    retrying_handler = with_retries(handler, trigger_policy)
    first_batch_id = first_batch_number(spark, state_folder)
    return start_query(
        lambda batch, batch_id: retrying_handler(batch, first_batch_id + batch_id),
        trigger_policy,
    )


def filter_by_topic(batch: DataFrame, topic_name: str) -> DataFrame:
    """Return the rows of a batch that came from the given topic."""
    return batch.filter(col("topic") == topic_name)


def await_all_termination(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
