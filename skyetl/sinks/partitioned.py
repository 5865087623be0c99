"""Partitioned Parquet tables that are updated one partition at a time.

The layout is plain Hive-style Parquet that any engine can read. A table supports one writer at a
time, and a reader that accesses a partition while it is being swapped must retry.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, collect_set, count, desc

from skyetl import files
from skyetl.runtime import observe_metrics, staged
from skyetl.schema import empty_frame
from skyetl.sinks.spec import TableSpec

# Above this many partitions, filter to the ones that exist before building the glob pattern.
_MAX_EXPLICIT_PARTITIONS = 1000


def store_whole(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _unique_attempt_options() -> dict[str, str]:
    """Return write options with a random attempt ID, so an append does not commit files left by a killed one."""
    return {"mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))}


class PartitionedTable:
    """A Parquet table defined by ``spec``, stored in its own directory under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{base_path.rstrip('/')}/{spec.name}"
        self._partition = spec.partitioning.column

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return files.matches_any(self.spark, f"{self.path}/{self._partition}=*")

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing files in the others."""
        return self.read_versioned(partitions).select(*self.spec.names)

    def read_versioned(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Like ``read``, but include the version columns."""
        return self._scan(partitions).drop(self._partition)

    def holds_any(self, partitions: Collection[int]) -> bool:
        """Return whether any of the given partitions exists."""
        return bool(partitions) and files.matches_any(
            self.spark, self._pattern(partitions)
        )

    def stored_partitions(self, candidates: Collection[int] | None = None) -> set[int]:
        """Return the existing partitions, optionally restricted to ``candidates``."""
        pattern = (
            self._folder_of("*") if candidates is None else self._pattern(candidates)
        )
        return {
            int(name.partition("=")[2])
            for name in files.list_matching_names(self.spark, pattern)
        }

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct partition values of ``rows``: one per month, day or hour."""
        return {
            row[0]
            for row in rows.select(self.spec.partitioning.number()).distinct().collect()
        }

    def within(self, rows: DataFrame, partitions: Collection[int]) -> DataFrame:
        """Filter ``rows`` to the given partitions."""
        return rows.filter(self.spec.partitioning.number().isin(*partitions))

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written."""
        rebalanced, get_metrics = observe_metrics(self._balanced(rows), rows=count("*"))
        self._save(rebalanced, "overwrite", partitionOverwriteMode="static")
        return get_metrics()["rows"]

    def replace(self, rows: DataFrame, partitions: Collection[int]) -> None:
        """Overwrite the given partitions with the matching ``rows``, truncating any that receive no rows."""
        if not partitions:
            return
        partition_rows = self.within(rows, partitions)
        rebalanced, get_metrics = observe_metrics(
            self._balanced(partition_rows), filled=collect_set(self._partition)
        )
        self._replace_filled(rebalanced)
        for partition in set(partitions) - set(get_metrics()["filled"]):
            partition_path = self._folder_of(partition)
            if files.exists(self.spark, partition_path):
                empty_frame(self.spark, self.spec.stored_columns).write.mode(
                    "overwrite"
                ).parquet(partition_path)

    def append(self, rows: DataFrame) -> None:
        """Append the rows as new files."""
        self._append_balanced(self._balanced(rows))

    def append_to(self, partition: int, rows: DataFrame) -> None:
        """Append a few rows to one partition. Other writers may append to other partitions concurrently."""
        writer = rows.select(*self.spec.stored_names).write.options(
            **_unique_attempt_options()
        )
        writer.mode("append").parquet(self._folder_of(partition))

    def append_new(self, rows: DataFrame) -> None:
        """Append the rows whose key and version are not yet in the table.

        The append is idempotent and never modifies existing files, so the table can be used as a
        streaming source. ``rows`` must be unique by key and version.
        """
        if not self.exists():
            self.append(rows)
            return
        with staged(rows) as incoming:
            existing = self.read_versioned(self.partitions_of(incoming))
            self.append(
                incoming.join(
                    existing, [*self.spec.key, *self.spec.version], "left_anti"
                )
            )

    def _scan(self, partitions: Collection[int] | None) -> DataFrame:
        schema = f"{self.spec.stored_columns}, {self._partition} bigint"
        if partitions is not None and len(partitions) > _MAX_EXPLICIT_PARTITIONS:
            partitions = self.stored_partitions().intersection(partitions)
        if not (self.exists() if partitions is None else self.holds_any(partitions)):
            return empty_frame(self.spark, schema)
        source_path = self.path if partitions is None else self._pattern(partitions)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(source_path)
        )

    def _folder_of(self, partition: int | str) -> str:
        return f"{self.path}/{self._partition}={partition}"

    def _pattern(self, partitions: Collection[int]) -> str:
        return f"{self.path}/{self._partition}={{{','.join(map(str, sorted(partitions)))}}}"

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it; Spark coalesces small partitions and splits large ones."""
        with_partition = rows.withColumn(
            self._partition, self.spec.partitioning.number()
        )
        return with_partition.hint("rebalance", self._partition)

    def _append_balanced(self, rebalanced: DataFrame) -> None:
        self._save(rebalanced, "append", **_unique_attempt_options())

    def _replace_filled(self, rebalanced: DataFrame) -> None:
        self._save(rebalanced, "overwrite", partitionOverwriteMode="dynamic")

    def _save(self, rebalanced: DataFrame, mode: str, **options: str) -> None:
        spec = self.spec
        sort_order = [
            desc(name) if name == spec.newest_first else asc(name) for name in spec.key
        ]
        rows = rebalanced.select(*spec.stored_names, self._partition)
        writer = rows.sortWithinPartitions(self._partition, *sort_order).write.options(
            **options
        )
        writer.mode(mode).partitionBy(self._partition).parquet(self.path)
