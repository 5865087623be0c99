"""Table specifications: schema, keys and partitioning."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    month,
    pmod,
    unix_micros,
    xxhash64,
    year,
)

from skyetl.functions.clock import DAY, HOUR, time_bucket
from skyetl.schema import parse_column_types

TOMBSTONE_COLUMN = "withdrawn"


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the expression that computes its value. Nulls map to partition 0.

    Fixed-interval time partitioning also sets ``instant`` (the timestamp column) and ``width`` (in microseconds).
    """

    column: str
    rule: Callable[[], Column]
    instant: str | None = None
    width: int | None = None

    def number(self) -> Column:
        """Return the expression for a row's partition value."""
        return coalesce(self.rule().cast("bigint"), lit(0))


def unpartitioned() -> Partitioning:
    """Use a single partition, for tables that stay small."""
    return Partitioning("part_all", lambda: lit(0))


def by_month(date_column: str) -> Partitioning:
    """Partition by the ``yyyymm`` of a date or local timestamp column."""
    return Partitioning(
        "part_month", lambda: year(date_column) * 100 + month(date_column)
    )


def by_year_and_month() -> Partitioning:
    """Partition by ``yyyymm``, computed from the ``year`` and ``month`` columns."""
    return Partitioning(
        "part_month", lambda: col("year").cast("bigint") * 100 + col("month")
    )


def by_period(partition_column: str, timestamp_column: str, width: int) -> Partitioning:
    """Partition by fixed intervals of ``width`` microseconds since the Unix epoch."""
    return Partitioning(
        partition_column,
        lambda: time_bucket(unix_micros(timestamp_column), width),
        timestamp_column,
        width,
    )


def by_day(timestamp_column: str) -> Partitioning:
    """Partition by UTC day."""
    return by_period("part_day", timestamp_column, DAY)


def by_hour(timestamp_column: str) -> Partitioning:
    """Partition by UTC hour."""
    return by_period("part_hour", timestamp_column, HOUR)


def by_bucket(key: str, num_buckets: int) -> Partitioning:
    """Partition by a hash of the key, so that a row can be located from its key alone."""
    return Partitioning("part_bucket", lambda: pmod(xxhash64(key), lit(num_buckets)))


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and layout.

    ``version`` orders writes to the same key. Version columns that are not in ``columns`` are
    stored as extra bigint columns, as is ``delivered_at``, which orders two writes when either
    has a null version. ``hidden`` declares additional storage-only columns. ``newest_first``
    names a key column that files are sorted by in descending order. ``keys_move`` means that the
    key does not determine the partition, so an update can move a row to another partition.
    With ``deltas``, newer versions are appended rather than merged in (merge-on-read).
    """

    name: str
    description: str
    columns: str
    partitioning: Partitioning
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    delivered_at: str | None = None
    hidden: str | None = None
    newest_first: str | None = None
    keys_move: bool = False
    deltas: bool = False

    @property
    def is_derived(self) -> bool:
        """Whether the table supports soft deletes through a tombstone column."""
        return TOMBSTONE_COLUMN in self.stored_names

    @property
    def names(self) -> list[str]:
        """Names of the columns visible to readers."""
        return list(parse_column_types(self.columns))

    @property
    def stored_columns(self) -> str:
        """The physical schema as DDL: visible, write-ordering and hidden columns."""
        ordering_columns = [
            f"{name} bigint"
            for name in (*self.version, self.delivered_at)
            if name and name not in self.names
        ]
        return ", ".join(filter(None, [self.columns, *ordering_columns, self.hidden]))

    @property
    def stored_names(self) -> list[str]:
        """Names of the columns in the physical schema."""
        return list(parse_column_types(self.stored_columns))


def streaming_table_spec(**fields: Any) -> TableSpec:
    """Build a spec for a merge-on-read table whose rows are superseded by later micro-batches."""
    return TableSpec(**{"version": ("batch_id",), **fields}, deltas=True)


def derived_table_spec(**fields: Any) -> TableSpec:
    """Build a ``streaming_table_spec`` whose rows can also be soft-deleted when their source data is corrected."""
    return streaming_table_spec(**fields, hidden=f"{TOMBSTONE_COLUMN} boolean")
