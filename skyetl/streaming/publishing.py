"""Publisher and consumer for the live airport KPI output topic.

A row is published whenever it changes, as one line of JSON keyed by airport. Delivery is
at-least-once, so consumers keep the latest message per airport and hour. When a correction leaves
an hour with no data, a tombstone message with ``withdrawn`` set retracts the row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json, when

from skyetl.functions import alias_columns
from skyetl.operators.versions import latest_per_key
from skyetl.sources.topics import Topic
from skyetl.streaming.views import AIRPORT_KPI

KPI_TOPIC = "kpi_rt"

_KPI_TABLE = AIRPORT_KPI.table


@dataclass(frozen=True)
class KpiPublisher:
    """A speed layer change listener that publishes changed KPI rows to ``topic``."""

    topic: Topic

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        tombstone_json, row_json = (
            to_json(struct(*columns), {"timeZone": "UTC"})
            for columns in ([*_KPI_TABLE.key, "withdrawn"], _KPI_TABLE.names)
        )
        value = when(col("withdrawn"), tombstone_json).otherwise(row_json)
        self.topic.publish(
            changes.select(*alias_columns(key="airport_code", value=value)).hint(
                "rebalance"
            ),
            batch_id,
        )


def consume_kpis(messages: DataFrame) -> DataFrame:
    """Decode the messages and return the latest per airport and hour, excluding retracted rows."""
    decoded = messages.withColumn(
        "kpi", from_json("value", f"{_KPI_TABLE.columns}, withdrawn boolean")
    )
    versions = decoded.select(
        "msg_offset", col("key").alias("message_key"), "value", "kpi.*"
    )
    return (
        latest_per_key(versions, _KPI_TABLE.key, ["msg_offset"])
        .filter(col("withdrawn").isNull())
        .select("message_key", "value", *_KPI_TABLE.names)
    )
