"""The platform metrics table, with one row per job run, batch load and micro-batch."""

from __future__ import annotations

import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, unix_millis

from skyetl.functions import alias_columns
from skyetl.operators.versions import latest_per_key
from skyetl.schema import literal_frame
from skyetl.sinks.keyed import UpsertReport
from skyetl.sinks.partitioned import PartitionedTable
from skyetl.sinks.spec import Partitioning, TableSpec
from skyetl.streaming.ingest import StoredBatch
from skyetl.streaming.runner import BatchAttempt, TriggerPolicy, first_batch_number

SUCCEEDED, FAILED = "succeeded", "failed"

RUN_METRICS = TableSpec(
    name="analytics_run_metrics",
    description="Outcome, run time, throughput, consumer lag and checkpoint of jobs, loads and micro-batches",
    columns="""
        job string, kind string, batch_id bigint, started_at timestamp, duration_seconds double,
        rows_read bigint, rows_rejected bigint, keys_written bigint, rows_per_second double,
        messages bigint, last_offset bigint, lag_messages bigint, lag_seconds double,
        checkpoint string, work_id bigint, status string, rows_stored bigint, error string
    """,
    partitioning=Partitioning("part_job", lambda: F.crc32("job")),
    key=("job", "kind", "work_id"),
)

_MAX_ERROR_CHARS = 2000


class _LatestAttemptsTable(PartitionedTable):
    """Stores every micro-batch attempt and deduplicates on read, keeping the latest."""

    def read_versioned(self, partitions: Collection[int] | None = None) -> DataFrame:
        return latest_per_key(
            super().read_versioned(partitions), self.spec.key, ["started_at"]
        )


@dataclass
class JobRun:
    """An in-progress job run. The job sets the number of rows read and the final row count of its tables."""

    job: str
    rows_read: int = 0
    rows_stored: int | None = None
    batches: dict[tuple[str, int], int] = field(default_factory=dict)
    """Message counts keyed by checkpoint and batch number, added to the run's total rows read."""


class RunMetrics:
    """Appends to the metrics table under ``folder``, partitioned by job."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.table = _LatestAttemptsTable(spark, folder, RUN_METRICS)
        self._run: JobRun | None = None
        self._last_recorded: dict[str, int] = {}

    @contextmanager
    def run(self, job: str) -> Iterator[JobRun]:
        """Record the block as a job run, even if it fails. A nested call only renames the active run."""
        if self._run:
            self._run.job = job
            yield self._run
            return
        run = JobRun(job)
        start_time = time.monotonic()
        error = None
        self._run = run
        try:
            yield run
        except BaseException as exc:
            error, run.rows_stored = exc, run.rows_stored or 0
            raise
        finally:
            self._run, rows_read = None, run.rows_read + sum(run.batches.values())
            self._record(
                run.job,
                "run",
                time.monotonic() - start_time,
                rows_read,
                error,
                rows_stored=run.rows_stored,
            )

    def ledger(self) -> DataFrame:
        """Return the run history: one row per job run, numbered by start time."""
        runs = self.table.read().filter(col("kind") == "run")
        return runs.select(
            row_number().over(Window.orderBy("started_at")).alias("run_no"),
            *[
                "job",
                "status",
                "rows_read",
                "rows_stored",
                "error",
                "started_at",
                "duration_seconds",
            ],
        )

    def record_load(
        self, table_name: str, report: UpsertReport, seconds: float
    ) -> None:
        """Record the metrics of a batch load. Used as a load listener."""
        self._record(
            table_name, "batch", seconds, report.rows_read, **_upsert_metrics(report)
        )

    def watching(self, trigger_policy: TriggerPolicy) -> TriggerPolicy:
        """Return a copy of the trigger policy with a listener that records every micro-batch attempt."""
        return replace(trigger_policy, listener=self._record_attempt)

    def record_batch(self, batch: StoredBatch) -> None:
        """Record a live ingest micro-batch. This listener receives more detail than the one in ``watching``.

        ``lag_messages`` is the number of messages already in the topic after this batch, and
        ``lag_seconds`` is the age of the batch's latest message.
        """
        aggs = alias_columns(
            size=count("*"),
            end=F.max("msg_offset"),
            newest=F.max(unix_millis("received_at")),
        )
        partition_stats = batch.messages.groupBy("topic_partition").agg(*aggs).collect()
        offsets = {row.topic_partition: row.end for row in partition_stats}
        latest_received_ms = max(row.newest for row in partition_stats)
        self._record_micro_batch(
            BatchAttempt(batch.checkpoint, batch.number, batch.messages, batch.seconds),
            messages=sum(row.size for row in partition_stats),
            rows_read=batch.report.rows_read,
            last_offset=max(offsets.values()),
            lag_messages=batch.topic.count_after(
                self.spark, offsets, latest_received_ms
            ),
            lag_seconds=time.time() - latest_received_ms / 1000,
            **_upsert_metrics(batch.report),
        )

    def _record_attempt(self, attempt: BatchAttempt) -> None:
        if self._last_recorded.get(attempt.checkpoint) != attempt.number:
            message_count = 0 if attempt.error else attempt.messages.count()
            self._record_micro_batch(attempt, message_count, rows_read=message_count)

    def _record_micro_batch(
        self, attempt: BatchAttempt, messages: int, rows_read: int, **details: object
    ) -> None:
        checkpoint = attempt.checkpoint
        batch_number = attempt.number
        job = checkpoint.rpartition("/")[2].lstrip("_")
        if not attempt.error:
            # Only a stream's first batch could already have been counted by a previous run.
            if self._run and (
                checkpoint in self._last_recorded
                or not self._has_succeeded(job, batch_number)
            ):
                self._run.batches[checkpoint, batch_number] = messages
            self._last_recorded[checkpoint] = batch_number
        details |= {
            "work_id": batch_number,
            "batch_id": batch_number - first_batch_number(self.spark, checkpoint),
        }
        details |= {"checkpoint": checkpoint, "messages": messages}
        self._record(
            job, "stream", attempt.seconds, rows_read, attempt.error, **details
        )

    def _has_succeeded(self, job: str, batch_number: int) -> bool:
        job_metrics = self.table.read([crc32(job.encode())])
        return not job_metrics.filter(
            (col("work_id") == batch_number) & (col("status") == SUCCEEDED)
        ).isEmpty()

    def _record(
        self,
        job: str,
        kind: str,
        seconds: float,
        rows_read: int,
        error: BaseException | None = None,
        **details: object,
    ) -> None:
        values = {
            "job": job,
            "kind": kind,
            "work_id": time.time_ns() // 1000,
            "started_at": (
                datetime.now(timezone.utc) - timedelta(seconds=seconds)
            ).isoformat(),
            "duration_seconds": seconds,
            "rows_read": rows_read,
            "rows_per_second": rows_read / seconds if seconds else None,
            "status": FAILED if error else SUCCEEDED,
            "error": (
                f"{type(error).__name__}: {error}"[:_MAX_ERROR_CHARS] if error else None
            ),
            **details,
        }
        row = [values.get(name) for name in RUN_METRICS.names]
        self.table.append_to(
            crc32(job.encode()), literal_frame(self.spark, [row], RUN_METRICS.columns)
        )


def _upsert_metrics(report: UpsertReport) -> dict[str, int]:
    return {"rows_rejected": report.rows_rejected, "keys_written": report.keys}
