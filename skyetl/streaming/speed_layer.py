"""Speed layer: ingest both live topics, enrich events with their nearest airport and maintain the live views."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyetl import files
from skyetl.cleaning.messages import aircraft_events, weather_events
from skyetl.cleaning.zone import RawZone
from skyetl.plans.traffic import locate_positions, locate_reports
from skyetl.schema import empty_frame, literal_frame
from skyetl.sinks.deltas import ChangeListener, RunningTotals
from skyetl.sinks.spec import streaming_table_spec, unpartitioned
from skyetl.sinks.stores import Store
from skyetl.sources.raw import AIRPORTS
from skyetl.sources.topics import Topic
from skyetl.streaming.incremental import LiveView, IncrementalViewMaintainer
from skyetl.streaming.runner import (
    AVAILABLE_NOW,
    TriggerPolicy,
    start_stream,
    filter_by_topic,
)
from skyetl.streaming.views import LOCATED_POSITIONS, LOCATED_REPORTS

EVENT_COUNTS = streaming_table_spec(
    name="analytics_event_counts",
    description="Valid and dropped events of the speed layer per topic",
    columns="topic string, valid_events bigint, invalid_events bigint",
    partitioning=unpartitioned(),
    key=("topic",),
)

_EVENT_TABLES = {"aircraft": LOCATED_POSITIONS, "weather": LOCATED_REPORTS}


class SpeedLayer:
    """Incrementally maintains ``views`` and their upstream views under ``folder``.

    Changes to each of ``views`` are also sent to its ``listeners`` entry and to the serving ``store``.
    If ``zone`` is omitted, events are not assigned an airport.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        views: Sequence[LiveView],
        zone: RawZone | None = None,
        listeners: Mapping[LiveView, ChangeListener] | None = None,
        store: Store | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.zone = zone
        self.listeners = listeners or {}
        view_listeners = {
            view: [store.table(view.table).apply] if store else [] for view in views
        }
        for view, listener in self.listeners.items():
            view_listeners.setdefault(view, []).append(listener)
        self._keeper = IncrementalViewMaintainer(
            spark,
            folder,
            f"{folder}/_speed_layer",
            view_listeners,
            zone,
            view_listeners,
        )
        self._store = store
        self._served = [view.table for view in views] if store else []
        self.positions = self._keeper.table(LOCATED_POSITIONS)
        self.event_counts = RunningTotals(spark, folder, EVENT_COUNTS)

    def start(
        self,
        aircraft: Topic | None = None,
        weather: Topic | None = None,
        pace: TriggerPolicy = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start or resume the query. Both topics share one stream, so views see their changes in the same batch."""
        topics = {
            name: topic
            for name, topic in (("aircraft", aircraft), ("weather", weather))
            if topic
        }
        if not topics:
            raise ValueError("The speed layer needs at least one topic.")
        self._fill_store()
        return start_stream(
            self.spark,
            topics,
            partial(self._apply, topics),
            self._keeper.state_folder,
            pace,
        )

    def read(self, view: LiveView) -> DataFrame:
        """Read the materialized view."""
        return self._keeper.table(view.table).read()

    def _fill_store(self) -> None:
        """Fully load tables that the previous run did not sync to this store, since batches only send changes."""
        manifest_path = f"{self._keeper.state_folder}/served"
        synced_targets = (files.read_text(self.spark, manifest_path) or "").splitlines()
        tables_by_target = {
            f"{self._store.address} {spec.name}": self._keeper.table(spec)
            for spec in self._served
        }
        for target, table in tables_by_target.items():
            table.recover()
            if target not in synced_targets and table.exists():
                self._store.table(table.spec).overwrite(table.read_versioned())
        if synced_targets != list(tables_by_target):
            files.write_text(self.spark, manifest_path, "\n".join(tables_by_target))

    def _located(self, topic: str, batch_df: DataFrame) -> DataFrame:
        airports = (
            self.zone.airports
            if self.zone
            else empty_frame(self.spark, AIRPORTS.columns)
        )
        if topic == "aircraft":
            return locate_positions(
                aircraft_events(filter_by_topic(batch_df, topic)),
                airports,
                "airport_name",
            )
        return locate_reports(
            weather_events(filter_by_topic(batch_df, topic)), airports
        )

    def _apply(
        self, topics: Collection[str], batch_df: DataFrame, batch_id: int
    ) -> None:
        specs = {topic: _EVENT_TABLES[topic] for topic in topics}
        reports_by_table = self._keeper.take_in(
            {spec: self._located(topic, batch_df) for topic, spec in specs.items()},
            batch_id,
        )
        reports_by_topic = {
            topic: reports_by_table[spec.name] for topic, spec in specs.items()
        }
        counts = [
            (topic, report.rows_valid, report.rows_rejected)
            for topic, report in reports_by_topic.items()
        ]
        self.event_counts.add(
            literal_frame(self.spark, counts, EVENT_COUNTS.columns), batch_id
        )
