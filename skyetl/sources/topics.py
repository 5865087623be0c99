"""Message topics. Each yields ``msg_offset``, ``received_at``, ``value`` and ``topic_partition``.

Offsets order messages within a topic partition; the partition is null for unpartitioned topics.
A lagging stream processes its entire backlog in micro-batches of bounded size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from skyetl import files
from skyetl.functions import alias_columns
from skyetl.runtime import get_shared_folder
from skyetl.schema import empty_frame
from skyetl.sources.raw import MESSAGE_COLUMNS, TOPIC_PARTITION, RawDataset

StartingOffsets = Literal["earliest", "latest"]

KEYED_MESSAGE_COLUMNS = f"{MESSAGE_COLUMNS}, key string"

# Default micro-batch size limits; topic options can override them.
BATCH_BYTES = 16 << 30
BATCH_MESSAGES = 20_000_000


class Topic(Protocol):
    """A message log that supports streaming reads, batch reads and appends.

    ``start`` sets the starting offsets for a consumer without a checkpoint.
    """

    start: StartingOffsets

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the topic as a batch DataFrame."""

    def count_after(
        self, spark: SparkSession, offsets: Mapping[int | None, int], received_ms: int
    ) -> int:
        """Count messages after the given per-partition offsets, which were reached at ``received_ms``."""

    def publish(self, messages: DataFrame, sequence_number: int) -> None:
        """Append ``key`` and ``value`` rows. ``sequence_number`` must increase with each call."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a folder of Parquet files; each file is a log segment.

    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to limit batch size.
    """

    path: str
    start: StartingOffsets = "earliest"
    columns: str = MESSAGE_COLUMNS
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def replaying(cls, dataset: RawDataset, raw_folder: str) -> FileTopic:
        """Create a topic that replays a raw zone table from the beginning."""
        return cls(dataset.path(raw_folder), columns=dataset.columns)

    def in_batches_of(self, max_bytes: int) -> FileTopic:
        """Return a copy with batches capped at ``max_bytes``. Files are not split; a larger file is its own batch."""
        return replace(
            self, options={**self.options, "maxBytesPerTrigger": str(max_bytes)}
        )

    def _settings(self) -> dict[str, str]:
        has_batch_limit = any(
            name.lower() in ("maxfilespertrigger", "maxbytespertrigger")
            for name in self.options
        )
        default_limit = (
            {} if has_batch_limit else {"maxBytesPerTrigger": str(BATCH_BYTES)}
        )
        return {"recursiveFileLookup": "true", **default_limit, **self.options}

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the folder from its first segment; skipping a backlog is handled by ``runner.start_stream``."""
        path = self.path
        if files.is_file(spark, path):
            # The file source rejects a single file path but accepts a glob that matches only that file.
            folder, separator, filename = path.rpartition("/")
            path = f"{folder}{separator}{{{filename}}}"
        return (
            spark.readStream.schema(f"{self.columns}, {TOPIC_PARTITION}")
            .options(**self._settings())
            .parquet(path)
        )

    def read(self, spark: SparkSession, **options: str) -> DataFrame:
        """Read all messages in the folder, or return an empty DataFrame if nothing has been published yet."""
        columns = f"{self.columns}, {TOPIC_PARTITION}"
        if not files.exists(spark, self.path):
            return empty_frame(spark, columns)
        return spark.read.schema(columns).parquet(
            self.path, recursiveFileLookup=True, **options
        )

    def count_after(
        self, spark: SparkSession, offsets: Mapping[int | None, int], received_ms: int
    ) -> int:
        """Count messages after ``offsets``, skipping segments written more than a day before ``received_ms``."""
        cutoff = f"{datetime.fromtimestamp(received_ms / 1000, UTC) - timedelta(days=1):%Y-%m-%dT%H:%M:%S}"
        offset_exprs = [
            when(col("topic_partition").eqNullSafe(partition), offset)
            for partition, offset in offsets.items()
        ]
        recent_df = self.read(spark, modifiedAfter=cutoff).filter(
            col("msg_offset") > min(offsets.values())
        )
        return recent_df.filter(col("msg_offset") > coalesce(*offset_exprs)).count()

    def publish(self, messages: DataFrame, sequence_number: int) -> None:
        """Append a segment. Its messages share ``sequence_number`` as their offset, so keys must be unique."""
        envelope = alias_columns(
            msg_offset=lit(sequence_number).cast("bigint"),
            received_at=current_timestamp(),
        )
        messages.select(*envelope, "value", "key").write.mode("append").parquet(
            self.path
        )


def replay_in_offset_order(
    spark: SparkSession, topics: Mapping[str, FileTopic], batch_bytes: int = BATCH_BYTES
) -> Iterator[Mapping[str, FileTopic]]:
    """Replay tables with unordered files by offset. The caller must fully consume the topics after each yield.

    Tables that need multiple batches are copied to a temporary topic one offset range at a time.
    """
    num_batches = math.ceil(
        max(files.get_size_bytes(spark, topic.path) for topic in topics.values())
        / batch_bytes
    )
    if num_batches <= 1:
        yield {name: topic.in_batches_of(batch_bytes) for name, topic in topics.items()}
        return
    probabilities = [i / num_batches for i in range(1, num_batches)]
    offset = col("msg_offset")
    messages = {name: topic.read(spark) for name, topic in topics.items()}
    offset_bounds = {
        name: [
            -(2**63),
            *map(
                int,
                df.approxQuantile("msg_offset", probabilities, 0.1 / num_batches)
                or probabilities,
            ),
            2**63 - 1,
        ]
        for name, df in messages.items()
    }
    with files.work_folder(spark, get_shared_folder(spark)) as folder:
        for i in range(num_batches):
            for name, df in messages.items():
                batch_df = df.filter(
                    (offset > offset_bounds[name][i])
                    & (offset <= offset_bounds[name][i + 1])
                )
                batch_df.write.mode("append").parquet(f"{folder}/{name}")
            yield {
                name: FileTopic(f"{folder}/{name}").in_batches_of(2**62)
                for name in topics
            }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka record columns to the common message schema."""
    return records.select(
        *alias_columns(
            msg_offset="offset",
            received_at="timestamp",
            value=col("value").cast("string"),
            key=col("key").cast("string"),
            topic_partition="partition",
        )
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed."""

    servers: str
    name: str
    start: StartingOffsets = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def _settings(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame. ``start`` applies only when there is no checkpoint."""
        reader_options = {
            "maxOffsetsPerTrigger": str(BATCH_MESSAGES),
            **self._settings(),
        }
        reader = spark.readStream.format("kafka").options(**reader_options)
        return from_kafka_records(
            reader.load(subscribe=self.name, startingOffsets=self.start)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the brokers."""
        reader = spark.read.format("kafka").options(**self._settings())
        return from_kafka_records(reader.load(subscribe=self.name))

    def count_after(
        self, spark: SparkSession, offsets: Mapping[int | None, int], received_ms: int
    ) -> int:
        """Count messages after ``offsets`` without fetching earlier ones."""
        starting_offsets = {
            self.name: {partition: offset + 1 for partition, offset in offsets.items()}
        }
        reader = spark.read.format("kafka").options(**self._settings())
        return reader.load(
            assign=json.dumps({self.name: list(offsets)}),
            startingOffsets=json.dumps(starting_offsets),
        ).count()

    def publish(self, messages: DataFrame, sequence_number: int) -> None:
        """Publish the messages. ``sequence_number`` is ignored because the brokers assign offsets."""
        writer = (
            messages.select("key", "value")
            .write.format("kafka")
            .options(**self._settings())
        )
        writer.save(topic=self.name)


def resolve_topic(
    uri: str,
    start: StartingOffsets = "earliest",
    columns: str = MESSAGE_COLUMNS,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Return a ``KafkaTopic`` for a ``kafka://servers/name`` URI, or a ``FileTopic`` for any other path."""
    if uri.startswith("kafka://"):
        servers, _, name = uri.removeprefix("kafka://").partition("/")
        if not servers or not name:
            raise ValueError(f"Expected kafka://servers/topic, got {uri}")
        return KafkaTopic(servers, name, start, options or {})
    return FileTopic(uri, start, columns, options or {})
