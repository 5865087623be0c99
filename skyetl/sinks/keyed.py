"""Tables with one row per key and last-write-wins upserts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    max_by,
    monotonically_increasing_id,
    struct,
    unix_micros,
    when,
)

from skyetl import files
from skyetl.functions import is_true, alias_columns, all_not_null
from skyetl.runtime import observe_metrics, staged
from skyetl.sinks.partitioned import PartitionedTable
from skyetl.sinks.spec import TableSpec


@dataclass(frozen=True)
class UpsertReport:
    """Row counts for an upsert and the partitions it wrote."""

    rows_read: int
    rows_rejected: int
    keys: int
    partitions: frozenset[int] = frozenset()

    @property
    def rows_valid(self) -> int:
        """Number of rows with no null key column."""
        return self.rows_read - self.rows_rejected

    @property
    def rows_replaced(self) -> int:
        """Number of valid rows superseded by another row with the same key in the same upsert."""
        return self.rows_valid - self.keys


@dataclass(frozen=True)
class StagedUpsert:
    """Deduplicated rows with non-null keys, staged for merging into a table."""

    rows: DataFrame
    report: UpsertReport


def _supersedes(candidate: Column, other: Column, spec: TableSpec) -> Column:
    """Check whether the ``candidate`` struct supersedes ``other``: by version if both have one, else by delivery time."""
    candidate_version, other_version = (
        struct(*[row[name].alias(name) for name in spec.version])
        for row in (candidate, other)
    )
    if not spec.delivered_at:
        return candidate_version > other_version
    both_versioned = (
        candidate[spec.version[0]].isNotNull() & other[spec.version[0]].isNotNull()
    )
    return when(both_versioned, candidate_version > other_version).otherwise(
        is_true(candidate[spec.delivered_at] > other[spec.delivered_at])
    )


def deduplicate_writes(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the highest-version row per key, with the key's input row count in ``_rows``.

    Ties go to the last row in input order. Rows with a null key column are deduplicated like
    any others, so that they can still be counted.
    """
    payload = struct(*[name for name in spec.stored_names if name not in spec.key])
    agg_exprs = alias_columns(
        _last=max_by(payload, struct(*spec.version, "_arrival")), _rows=count("*")
    )
    latest = col("_last")
    latest_unversioned = col("_unnumbered")
    if spec.delivered_at:
        if spec.delivered_at not in rows.columns:
            rows = rows.withColumn(spec.delivered_at, unix_micros(current_timestamp()))
        delivery_order = when(
            ~all_not_null(*spec.version), struct(spec.delivered_at, "_arrival")
        )
        agg_exprs += alias_columns(_unnumbered=max_by(payload, delivery_order))
        latest = when(
            _supersedes(latest_unversioned, latest, spec), latest_unversioned
        ).otherwise(latest)
    aggregated = (
        rows.withColumn("_arrival", monotonically_increasing_id())
        .groupBy(*spec.key)
        .agg(*agg_exprs)
    )
    return aggregated.withColumn("_last", latest).select(*spec.key, "_last.*", "_rows")


def drop_null_keys(
    deduplicated: DataFrame, spec: TableSpec
) -> tuple[DataFrame, Callable[[], UpsertReport]]:
    """Drop rows with a null key column from the output of ``deduplicate_writes``.

    The report is only available once the returned rows have been written.
    """
    has_valid_key = all_not_null(*spec.key)
    observed, get_metrics = observe_metrics(
        deduplicated,
        rows_read=F.sum("_rows"),
        rows_rejected=F.sum(when(~has_valid_key, col("_rows"))),
        keys=count_if(has_valid_key),
        partitions=collect_set(when(has_valid_key, spec.partitioning.number())),
    )

    def get_report() -> UpsertReport:
        metrics = get_metrics()
        return UpsertReport(
            metrics["rows_read"] or 0,
            metrics["rows_rejected"] or 0,
            metrics["keys"],
            frozenset(metrics["partitions"]),
        )

    return observed.filter(has_valid_key), get_report


class MergedTable(PartitionedTable):
    """A table whose partitions are rewritten from their existing contents.

    Spark swaps partitions one by one, so a job that fails midway could lose existing rows.
    Merged rows are therefore staged first and marked as pending; the next writer completes
    any pending swap before doing anything else.
    """

    @property
    def _merge_area(self) -> str:
        return f"{self.path}/_merges"

    def _note_pending(self, staging_dir: str) -> None:
        files.write_text(
            self.spark, f"{self._merge_area}/pending", staging_dir.rpartition("/")[2]
        )

    def recover(self) -> None:
        """Complete a merge that was interrupted during its partition swap."""
        pending = files.read_text(self.spark, f"{self._merge_area}/pending")
        if not pending:
            return
        staging_dir = f"{self._merge_area}/{pending}"
        partitions = files.read_numbers(self.spark, f"{staging_dir}/partitions")
        self.replace(
            self.spark.read.schema(self.spec.stored_columns).parquet(
                f"{staging_dir}/merged"
            ),
            partitions,
        )
        self._note_pending("")

    def compact(self, partitions: Collection[int] | None = None) -> None:
        """Rewrite the given partitions (default: all) into a few sorted files without changing the data."""
        self.recover()
        partitions = (
            self.partitions_of(self.read()) if partitions is None else partitions
        )
        self._swap_in(self.read_versioned(partitions), partitions)

    def _swap_in(self, merged: DataFrame, partitions: Collection[int]) -> None:
        if not partitions:
            return
        with files.work_folder(self.spark, self._merge_area) as staging_dir:
            merged.select(*self.spec.stored_names).write.parquet(
                f"{staging_dir}/merged"
            )
            files.write_numbers(self.spark, f"{staging_dir}/partitions", partitions)
            self._note_pending(staging_dir)
            self.recover()


class KeyedTable(MergedTable):
    """A copy-on-write table with one row per key. The highest version wins regardless of write order."""

    def upsert(self, rows: DataFrame) -> UpsertReport:
        """Merge ``rows`` into the table, reading them once. Rows with a null key column are counted and dropped."""
        self.recover()
        if self.exists():
            with self.receive(rows) as batch:
                return self.merge(batch)
        valid_rows, get_report = drop_null_keys(
            self._balanced(deduplicate_writes(rows, self.spec)), self.spec
        )
        self._replace_filled(valid_rows)
        return get_report()

    @contextmanager
    def receive(self, rows: DataFrame) -> Iterator[StagedUpsert]:
        """Stage an upsert, for jobs that compare incoming rows with the table before calling ``merge``."""
        self.recover()
        valid_rows, get_report = drop_null_keys(
            deduplicate_writes(rows, self.spec), self.spec
        )
        with staged(valid_rows.select(*self.spec.stored_names, "_rows")) as incoming:
            yield StagedUpsert(incoming, get_report())

    def merge(self, batch: StagedUpsert) -> UpsertReport:
        """Rewrite the partitions in which an existing row is superseded, and only append to the others.

        Conflicting keys are materialised first. There are usually few, in which case superseded
        rows can be filtered out without shuffling either the existing or the incoming rows.
        """
        key = list(self.spec.key)
        target_partitions = batch.report.partitions
        is_superseded = col("_superseded")
        conflicts, get_metrics = observe_metrics(
            self._clashes(batch),
            outdated=collect_set(when(is_superseded, col("_holder"))),
        )
        with staged(conflicts) as conflicts:
            rewrite_partitions = frozenset(get_metrics()["outdated"])
            if rewrite_partitions and self.spec.keys_move:
                # A row that changes partition must be deleted and reinserted in the same swap.
                rewrite_partitions |= target_partitions
            unchanged = self.read_versioned(rewrite_partitions).join(
                conflicts.filter(is_superseded), key, "left_anti"
            )
            upserts = batch.rows.select(*self.spec.stored_names).join(
                conflicts.filter(~is_superseded), key, "left_anti"
            )
            self._swap_in(
                unchanged.unionByName(self.within(upserts, rewrite_partitions)),
                rewrite_partitions,
            )
            if append_partitions := target_partitions - rewrite_partitions:
                self.append(self.within(upserts, append_partitions))
        return replace(batch.report, partitions=target_partitions | rewrite_partitions)

    def _clashes(self, batch: StagedUpsert) -> DataFrame:
        """Return the incoming keys that already exist in the table. Only key and version columns are scanned."""
        spec = self.spec
        version = struct(*filter(None, [*self.spec.version, self.spec.delivered_at]))
        existing = self.read_versioned(
            None if spec.keys_move else batch.report.partitions
        )
        return (
            existing.select(
                *spec.key,
                *alias_columns(_stored=version, _holder=spec.partitioning.number()),
            )
            .join(
                batch.rows.select(*spec.key, *alias_columns(_delivered=version)),
                list(spec.key),
            )
            .select(
                *spec.key,
                "_holder",
                *alias_columns(
                    _superseded=_supersedes(col("_delivered"), col("_stored"), spec)
                ),
            )
        )
