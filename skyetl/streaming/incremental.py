"""Incrementally maintained views that stay correct with late, early, duplicate and corrected events.

Watermarked state would drop events that arrive hours late, and could not retract a row when its
source event is corrected. Events are therefore stored in keyed, time-partitioned tables. For each
view, a batch determines the affected keys (aircraft or airports) and time ranges, recomputes only
those rows, and appends the changes. Views may depend on other views.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from skyetl import files
from skyetl.cleaning.zone import RawZone
from skyetl.functions import alias_columns
from skyetl.functions.clock import time_bucket
from skyetl.runtime import observe_metrics, run_concurrently, staged
from skyetl.sinks.deltas import ChangeListener, DeltaTable
from skyetl.sinks.keyed import UpsertReport
from skyetl.sinks.spec import TableSpec

# Inclusive bounds, in epoch microseconds, of the rows being built; None means unbounded.
TimeRange = tuple[int, int] | None
# Maps each table written by a batch to the partitions that may have changed; None means any partition.
_WrittenPartitions = Mapping[str, Collection[int] | None]


@dataclass(frozen=True)
class ViewInput:
    """An upstream table or view. An output row at time t depends on its rows from t - ``back`` to t + ``ahead``."""

    source: TableSpec | LiveView
    back: int = 0
    ahead: int = 0

    @property
    def table(self) -> TableSpec:
        """The spec of the table that stores this input."""
        return self.source.table if isinstance(self.source, LiveView) else self.source


@dataclass(frozen=True)
class LiveView:
    """A time-partitioned materialized view that ``build`` computes from its ``inputs``.

    ``per`` is an optional grouping key: an output row depends only on input rows with the same key value.
    ``lookup`` reads static data from the raw zone, passed to ``build`` as an additional argument.
    """

    table: TableSpec
    build: Callable[..., DataFrame]
    inputs: tuple[ViewInput, ...]
    per: str | None
    lookup: Callable[[RawZone, TimeRange], DataFrame] | None = None

    @property
    def parents(self) -> list[LiveView]:
        """The direct upstream views."""
        return [
            view_input.source
            for view_input in self.inputs
            if isinstance(view_input.source, LiveView)
        ]

    @property
    def depth(self) -> int:
        """The length of the longest chain of upstream views that must be refreshed before this one."""
        return max((parent.depth + 1 for parent in self.parents), default=0)

    def depends_on(self, table: TableSpec) -> bool:
        """Return whether the table is a direct or transitive input of this view."""
        return any(
            view_input.table == table
            for view in resolve_view_dependencies([self])
            for view_input in view.inputs
        )


def resolve_view_dependencies(views: Iterable[LiveView]) -> list[LiveView]:
    """Return the views and their transitive dependencies, deduplicated and in topological order."""
    unique_views = {
        dependency: None
        for view in views
        for dependency in (*resolve_view_dependencies(view.parents), view)
    }
    return sorted(unique_views, key=attrgetter("depth"))


@dataclass(frozen=True)
class _RefreshScope:
    """The view rows a batch may affect: those in ``partitions`` within the per-key time ranges in ``stretches``."""

    view: LiveView
    stretches: DataFrame
    partitions: frozenset[int]
    span: tuple[int, int]

    def restrict(self, df: DataFrame, view_input: ViewInput) -> DataFrame:
        """Filter an input to the rows that this scope depends on."""
        time_column = view_input.table.partitioning.instant
        bounds = (self.span[0] - view_input.back, self.span[1] + view_input.ahead)
        df = df.filter(
            col(time_column).between(
                *[timestamp_micros(lit(bound)) for bound in bounds]
            )
        )
        if not self.view.per:
            return df
        in_range = unix_micros(time_column).between(
            col("_first") - view_input.back, col("_last") + view_input.ahead
        )
        return df.join(
            self.stretches, (col(self.view.per) == col("_per")) & in_range, "left_semi"
        )

    def read(self, table: DeltaTable, view_input: ViewInput) -> DataFrame:
        """Read the table and apply ``restrict``, pruning partitions so that only relevant ones are listed."""
        view_width = self.view.table.partitioning.width
        input_width = view_input.table.partitioning.width
        input_partitions = set()
        for partition in self.partitions:
            start = max(partition * view_width, self.span[0])
            end = min((partition + 1) * view_width - 1, self.span[1])
            input_partitions.update(
                range(
                    (start - view_input.back) // input_width,
                    (end + view_input.ahead) // input_width + 1,
                )
            )
        return self.restrict(table.read(input_partitions), view_input)


class IncrementalViewMaintainer:
    """Maintains event tables and their ``views`` under ``folder``, storing its own state in ``state_folder``.

    Lookups are reloaded from ``zone`` in every batch, so a running stream picks up their updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state_folder: str,
        views: Iterable[LiveView],
        zone: RawZone | None = None,
        listeners: Mapping[LiveView, Sequence[ChangeListener]] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.state_folder = state_folder
        self.zone = zone
        self.views = resolve_view_dependencies(views)
        self.listeners = listeners or {}
        if zone is None and (
            views_with_lookup := [view.table.name for view in self.views if view.lookup]
        ):
            raise ValueError(
                f"{views_with_lookup[0]} needs the timetable or airports of a raw zone."
            )

    def table(self, spec: TableSpec) -> DeltaTable:
        """Return the stored event table or view for ``spec``."""
        return DeltaTable(self.spark, self.folder, spec)

    def take_in(
        self, events: Mapping[TableSpec, DataFrame], batch_id: int
    ) -> dict[str, UpsertReport]:
        """Store a batch of events, refresh all views and return an upsert report per event table. Idempotent.

        Views that are new or have missed a batch are rebuilt from all stored events; others refresh incrementally.
        """
        state_path = f"{self.state_folder}/current_views"
        configured_views = {view.table.name for view in self.views}
        current_views = set((files.read_text(self.spark, state_path) or "").split())
        if current_views - configured_views:
            files.write_text(
                self.spark,
                state_path,
                " ".join(sorted(current_views & configured_views)),
            )

        batch_id_expr = lit(batch_id).cast("bigint")
        write_tasks = {
            spec.name: partial(
                self.table(spec).add_versions, df.withColumn("batch_id", batch_id_expr)
            )
            for spec, df in events.items()
        }
        reports = run_concurrently(self.spark, write_tasks)
        written = {
            name: report.partitions
            for name, report in reports.items()
            if report.partitions
        }
        for _, views_at_depth in groupby(self.views, attrgetter("depth")):
            refresh_tasks = {}
            for view in views_at_depth:
                refresh = (
                    partial(self._revise, written=written)
                    if view.table.name in current_views
                    else self._rebuild
                )
                refresh_tasks[view.table.name] = partial(refresh, view, batch_id)
            refreshed = run_concurrently(self.spark, refresh_tasks)
            written |= {
                name: partitions
                for name, partitions in refreshed.items()
                if partitions is None or partitions
            }
        if configured_views - current_views:
            files.write_text(self.spark, state_path, " ".join(sorted(configured_views)))
        for spec in (*events, *[view.table for view in self.views]):
            self.table(spec).settle()
        return reports

    def _rebuild(self, view: LiveView, batch_id: int) -> None:
        table = self.table(view.table)
        table.recover()
        view_df = self._build(
            view,
            [self.table(view_input.table).read() for view_input in view.inputs],
            None,
        )
        table.apply(
            table.changes(view_df, table.read()), batch_id, self.listeners.get(view, ())
        )

    def _revise(
        self, view: LiveView, batch_id: int, written: _WrittenPartitions
    ) -> Collection[int]:
        table = self.table(view.table)
        table.recover()
        changed_inputs = [
            view_input for view_input in view.inputs if view_input.table.name in written
        ]
        if not changed_inputs:
            return ()
        affected_ranges, get_metrics = observe_metrics(
            self._stretches(view, changed_inputs, written, batch_id),
            partitions=collect_set("_partition"),
            first=F.min("_first"),
            last=F.max("_last"),
        )
        with staged(affected_ranges) as affected_ranges:
            metrics = get_metrics()
            view_as_input = ViewInput(view)
            scope = _RefreshScope(
                view,
                affected_ranges,
                frozenset(metrics["partitions"]),
                (metrics["first"], metrics["last"]),
            )
            if scope.partitions:
                input_dfs = [
                    scope.read(self.table(view_input.table), view_input)
                    for view_input in view.inputs
                ]
                view_df = scope.restrict(
                    table.within(
                        self._build(view, input_dfs, scope.span), scope.partitions
                    ),
                    view_as_input,
                )
                table.apply(
                    table.changes(view_df, scope.read(table, view_as_input)),
                    batch_id,
                    self.listeners.get(view, ()),
                )
        return scope.partitions

    def _build(
        self, view: LiveView, input_dfs: Sequence[DataFrame], time_range: TimeRange
    ) -> DataFrame:
        return view.build(
            *input_dfs, *([view.lookup(self.zone, time_range)] if view.lookup else [])
        )

    def _stretches(
        self,
        view: LiveView,
        changed_inputs: Sequence[ViewInput],
        written: _WrittenPartitions,
        batch_id: int,
    ) -> DataFrame:
        """Return the time range affected by the batch for each grouping key (``per``) and view partition."""
        range_dfs = []
        for view_input in changed_inputs:
            time_column = view_input.table.partitioning.instant
            columns = [time_column, view.per] if view.per else [time_column]
            changed_df = (
                self.table(view_input.table)
                .touched_by(batch_id, written[view_input.table.name], columns)
                .dropna()
            )
            event_micros = unix_micros(time_column)
            range_dfs.append(
                changed_df.select(
                    *alias_columns(
                        _per=view.per or lit(0),
                        _first=event_micros - view_input.ahead,
                        _last=event_micros + view_input.back,
                    )
                )
            )
        width = view.table.partitioning.width
        return (
            reduce(DataFrame.unionByName, range_dfs)
            .withColumn(
                "_partition",
                explode(
                    sequence(time_bucket("_first", width), time_bucket("_last", width))
                ),
            )
            .groupBy("_per", "_partition")
            .agg(*alias_columns(_first=F.min("_first"), _last=F.max("_last")))
        )
