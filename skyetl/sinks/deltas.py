"""Merge-on-read keyed tables for streaming, where write cost must scale with batch size.

Each batch only appends its rows as newer versions of their keys. Readers deduplicate partitions
that have such deltas to the latest version per key, and read all other partitions as is.
Partitions are periodically compacted back to one row per key.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    first,
    lit,
    struct,
)

from skyetl import files
from skyetl.operators.versions import latest_per_key
from skyetl.runtime import observe_metrics, staged
from skyetl.sinks.keyed import (
    MergedTable,
    UpsertReport,
    drop_null_keys,
    deduplicate_writes,
)
from skyetl.sinks.spec import TOMBSTONE_COLUMN

MergeAggregate = Callable[[str], Column]
# Called with a batch's changed rows, including the ``withdrawn`` tombstone flag, and the batch ID.
ChangeListener = Callable[[DataFrame, int], None]

# A partition is compacted this many batches after its first delta.
SETTLE_AFTER_BATCHES = 100


def semi_join_null_safe(
    rows: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key appears in ``right_df``, using null-safe equality."""
    right_keys = right_df.select(*[col(name).alias(f"_wanted_{name}") for name in key])
    return rows.join(
        right_keys,
        [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in key],
        "left_semi",
    )


class DeltaTable(MergedTable):
    """A merge-on-read table whose ``read`` returns one row per key. A key must always map to the same partition."""

    def read_versioned(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the latest version of each key, excluding deleted keys."""
        rows = self._scan(partitions)
        if delta_partitions := self.unsettled(partitions):
            has_deltas = col(self._partition).isin(delta_partitions)
            latest = latest_per_key(
                rows.filter(has_deltas), self.spec.key, self.spec.version
            )
            rows = rows.filter(~has_deltas).unionByName(latest)
        return (
            rows.filter(~col(TOMBSTONE_COLUMN)) if self.spec.is_derived else rows
        ).drop(self._partition)

    def read_all_versions(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the rows as stored, including superseded versions and tombstones."""
        return super().read_versioned(partitions)

    def unsettled(self, partitions: Collection[int] | None = None) -> list[int]:
        """Return which of the partitions have uncompacted deltas. All others store one row per key."""
        return [
            partition
            for partition in self._ages()
            if partitions is None or partition in partitions
        ]

    def touched_by(
        self, batch_id: int, partitions: Collection[int] | None, columns: Sequence[str]
    ) -> DataFrame:
        """Return ``columns`` for all versions, old and new, of the keys that a batch wrote to these partitions.

        A replayed batch gets the same result, provided that ``settle`` only runs after a batch completes.
        """
        versions = self.read_all_versions(partitions)
        affected = versions.filter(col("batch_id") == batch_id)
        if not set(columns) <= set(self.spec.key) and self.unsettled(partitions):
            affected = semi_join_null_safe(versions, affected, self.spec.key)
        return affected.select(*columns)

    def upsert(self, rows: DataFrame) -> UpsertReport:
        """Upsert the rows as a single batch."""
        report = self.add_versions(rows)
        self.settle()
        return report

    def add_versions(self, rows: DataFrame) -> UpsertReport:
        """Append the latest row for each non-null key in ``rows``, without reading existing data."""
        self.recover()
        if not self.exists():
            valid_rows, get_report = drop_null_keys(
                self._balanced(deduplicate_writes(rows, self.spec)), self.spec
            )
            self._append_balanced(valid_rows)
            return get_report()
        valid_rows, get_report = drop_null_keys(
            deduplicate_writes(rows, self.spec), self.spec
        )
        with staged(valid_rows) as incoming:
            self._append_deltas(incoming, get_report().partitions)
        return get_report()

    def changes(self, rows: DataFrame, existing: DataFrame) -> DataFrame:
        """Diff ``rows`` against ``existing``, returning inserts, updates and deletes (flagged as ``withdrawn``)."""
        key = self.spec.key
        value_columns = [name for name in self.spec.names if name not in self.spec.key]
        if not self.exists():
            return rows.select(*self.spec.names, lit(False).alias(TOMBSTONE_COLUMN))
        payload = struct(*value_columns, lit(True).alias("_is_there"))
        after = rows.select(*key, payload.alias("after"))
        before = existing.select(*key, payload.alias("before"))
        return (
            after.unionByName(before, allowMissingColumns=True)
            .groupBy(*key)
            .agg(
                *[
                    first(side, ignorenulls=True).alias(side)
                    for side in ("after", "before")
                ]
            )
            .filter(~col("after").eqNullSafe(col("before")))
            .select(
                *key,
                coalesce("after", "before").alias("content"),
                col("after").isNull().alias(TOMBSTONE_COLUMN),
            )
            .select(
                *[
                    name if name in key else f"content.{name}"
                    for name in self.spec.names
                ],
                TOMBSTONE_COLUMN,
            )
        )

    def apply(
        self,
        changes: DataFrame,
        batch_id: int,
        listeners: Sequence[ChangeListener] = (),
    ) -> None:
        """Append ``changes`` as version ``batch_id``. Listeners run first, since a replay after the write finds no changes."""
        self.recover()
        (version_column,) = self.spec.version
        versioned = changes.withColumn(version_column, lit(batch_id).cast("bigint"))
        if not listeners and not self.exists():
            self.append(versioned)
            return
        with self._staged(versioned) as (incoming, partitions):
            for listener in listeners if partitions else ():
                listener(incoming.drop(version_column), batch_id)
            self._append_deltas(incoming, partitions)

    def settle(self) -> None:
        """Record a completed batch and compact the partitions whose delta age has reached ``SETTLE_AFTER_BATCHES``."""
        if ages := {partition: age + 1 for partition, age in self._ages().items()}:
            self._note_ages(ages)
            if to_compact := [
                partition
                for partition, age in ages.items()
                if age >= SETTLE_AFTER_BATCHES
            ]:
                self.compact(to_compact)

    def compact(self, partitions: Collection[int] | None = None) -> None:
        """Rewrite the given partitions (default: all) into a few sorted files with one row per key."""
        partitions = self.stored_partitions() if partitions is None else partitions
        super().compact(partitions)
        self._note_ages(
            {
                partition: age
                for partition, age in self._ages().items()
                if partition not in partitions
            }
        )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[tuple[DataFrame, frozenset[int]]]:
        rows, get_metrics = observe_metrics(
            rows, partitions=collect_set(self.spec.partitioning.number())
        )
        with staged(rows.select(*self.spec.stored_names)) as staged_rows:
            yield staged_rows, frozenset(get_metrics()["partitions"])

    def _append_deltas(self, rows: DataFrame, partitions: Collection[int]) -> None:
        if partitions:
            self._note_ages(
                dict.fromkeys(self.stored_partitions(partitions), 0) | self._ages()
            )
            self.append(rows)

    def _ages(self) -> dict[int, int]:
        """Map each partition with deltas to the number of batches since its first delta.

        If the metadata file was only partially written, assume that every partition has deltas.
        """
        ages_json = files.read_text(self.spark, f"{self.path}/_deltas")
        try:
            return {} if ages_json is None else dict(json.loads(ages_json))
        except ValueError:
            return dict.fromkeys(self.stored_partitions(), 0)

    def _note_ages(self, ages: Mapping[int, int]) -> None:
        files.write_text(
            self.spark, f"{self.path}/_deltas", json.dumps(list(ages.items()))
        )


class RunningTotals(DeltaTable):
    """Incremental aggregates that apply each micro-batch exactly once.

    The spec's version must be ``batch_id``: each row records the last batch merged into it, so
    replaying a batch is a no-op.
    """

    def add(
        self,
        partials: DataFrame,
        batch_id: int,
        folds: Mapping[str, MergeAggregate] | None = None,
    ) -> frozenset[int]:
        """Merge partial aggregates, one row per key, into the totals and return the affected partitions.

        Columns without an aggregate function in ``folds`` are summed.
        """
        self.recover()
        key, folds = self.spec.key, {**(folds or {}), "batch_id": F.max}
        agg_exprs = [
            folds.get(name, F.sum)(name).alias(name)
            for name in self.spec.stored_names
            if name not in key
        ]
        is_new = count_if(col("batch_id") >= batch_id) == 1
        versioned = partials.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if not self.exists():
            rebalanced, get_metrics = observe_metrics(
                self._balanced(versioned), partitions=collect_set(self._partition)
            )
            self._append_balanced(rebalanced)
            return frozenset(get_metrics()["partitions"])
        with self._staged(versioned) as (totals, partitions):
            if self.holds_any(partitions):
                combined = semi_join_null_safe(
                    self.read_versioned(partitions), totals, key
                ).unionByName(totals)
                totals = (
                    combined.groupBy(*key)
                    .agg(*agg_exprs, is_new.alias("_is_new"))
                    .filter("_is_new")
                )
            self._append_deltas(totals, partitions)
        self.settle()
        return partitions
