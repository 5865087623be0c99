"""Backends for storing and serving keyed tables: a Parquet data lake or a database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from skyetl.operators.versions import latest_per_key
from skyetl.sinks.deltas import DeltaTable
from skyetl.sinks.keyed import (
    KeyedTable,
    UpsertReport,
    drop_null_keys,
    deduplicate_writes,
)
from skyetl.sinks.spec import TOMBSTONE_COLUMN, TableSpec


class UpsertTarget(Protocol):
    """A table that supports upserts by key."""

    def upsert(self, rows: DataFrame) -> UpsertReport:
        """Write the latest version of each non-null key in ``rows``."""

    def overwrite(self, rows: DataFrame) -> object:
        """Replace the table's contents with ``rows``."""

    def read(self) -> DataFrame:
        """Read all stored rows."""


class DerivedTarget(UpsertTarget, Protocol):
    """An upsert target for a derived spec, with support for soft deletes."""

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert or soft-delete rows by key. ``batch_id`` must increase with each call."""


class Store(Protocol):
    """A storage backend for keyed tables."""

    @property
    def address(self) -> str:
        """The unique identifier of this store."""

    def table(self, spec: TableSpec) -> UpsertTarget | DerivedTarget:
        """Return the table for ``spec``."""


@dataclass(frozen=True)
class Lake:
    """A store of keyed Parquet tables, each in its own directory under ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def address(self) -> str:
        """The root path of the lake."""
        return self.folder

    def table(self, spec: TableSpec) -> KeyedTable | DeltaTable:
        """Return the table for ``spec``."""
        return (DeltaTable if spec.deltas else KeyedTable)(
            self.spark, self.folder, spec
        )


@dataclass(frozen=True)
class ConnectorStore:
    """A database whose Spark connector upserts by primary key on append, such as Cassandra.

    The tables must already exist. ``options`` are passed to the connector with ``{table}`` replaced by the table
    name; they set the keyspace as well as tuning such as write batch size and concurrency. Versions are only
    compared within an upsert; across upserts, the last write wins. Spark cannot delete individual rows, so
    tables backing live views need the additional columns ``batch_id`` and ``withdrawn``.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def address(self) -> str:
        """The format and a checksum of the options, since they may contain passwords."""
        return f"{self.format}:{crc32(repr(sorted(self.options.items())).encode()):08x}"

    def table(self, spec: TableSpec) -> ConnectorTable:
        """Return the table for ``spec``."""
        options = {
            name: value.replace("{table}", spec.name)
            for name, value in self.options.items()
        }
        return ConnectorTable(
            self.spark, spec, self.format, {**options, "table": spec.name}
        )


@dataclass(frozen=True)
class ConnectorTable:
    """A table in a ``ConnectorStore``."""

    spark: SparkSession
    spec: TableSpec
    format: str
    options: Mapping[str, str]

    def upsert(self, rows: DataFrame) -> UpsertReport:
        """Deduplicate by key before writing, so that the result does not depend on task order."""
        valid_rows, get_report = drop_null_keys(
            deduplicate_writes(rows, self.spec), self.spec
        )
        self._send(valid_rows.select(*self.spec.names), "append")
        return get_report()

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._send(
            rows.select(
                *(self.spec.stored_names if self.spec.is_derived else self.spec.names)
            ),
            "overwrite",
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write changed rows and tombstones.

        Primary keys cannot be null, so the null code of a total row is written as an empty string.
        """
        versioned = changes.withColumn("batch_id", lit(batch_id).cast("bigint")).fillna(
            "", self.spec.key
        )
        self._send(versioned.select(*self.spec.stored_names), "append")

    def read(self) -> DataFrame:
        """Read all stored rows that have not been soft-deleted."""
        rows = self.spark.read.format(self.format).options(**self.options).load()
        if self.spec.is_derived:
            rows = latest_per_key(rows, self.spec.key, self.spec.version).filter(
                ~col(TOMBSTONE_COLUMN)
            )
        return rows.select(*self.spec.names)

    def _send(self, rows: DataFrame, mode: str) -> None:
        rows.write.format(self.format).options(**self.options).mode(mode).save()


def preview_rows(rows: DataFrame, spec: TableSpec, limit: int) -> DataFrame:
    """Return up to ``limit`` rows: the latest for a time series, otherwise the first in key order."""
    time_order = [desc(spec.newest_first)] if spec.newest_first else []
    return rows.orderBy(*time_order, *(spec.key or spec.names[:1])).limit(limit)
