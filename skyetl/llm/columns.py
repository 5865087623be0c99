"""Helpers for adding columns to an arbitrary DataFrame without name collisions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from skyetl.runtime import materialize


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so that it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns of ``df``, quoted to support names containing dots or backticks."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


@dataclass
class TempColumnScope:
    """A DataFrame wrapper that tracks uniquely named temporary columns and drops them in ``finish``."""

    rows: DataFrame
    _working: tuple[str, ...] = ()

    def _reserve(self, name: str) -> str:
        name = unique_column_name(self.rows, name)
        self._working += (name,)
        return name

    def keep(self, expr: Column) -> Column:
        """Evaluate an expensive expression once per row into a temporary column, and return that column."""
        name = self._reserve("value")
        self.rows = self.rows.withColumn(name, expr)
        return col(name)

    def stored(self, columns: Sequence[str]) -> TempColumnScope:
        """Return a materialized copy containing only ``columns`` and the temporary columns."""
        return TempColumnScope(
            materialize(self.rows.select(*columns, *self._working)), self._working
        )

    def look_up(self, table: DataFrame, /, **keys: Column) -> Column:
        """Left join ``table`` on ``keys`` and return its non-key columns as a struct, or null if unmatched.

        ``table`` must have one row per key, and the join is null-safe. If ``table`` is materialized,
        Spark broadcasts it when it is small and otherwise splits skewed join partitions.
        """
        match_col = self._reserve("found")
        key_aliases = {key: self._reserve(f"key_{key}") for key in keys}
        values = struct(*[column for column in table.columns if column not in keys])
        table = table.select(
            values.alias(match_col),
            *[col(key).alias(name) for key, name in key_aliases.items()],
        )
        self.rows = self.rows.join(
            table,
            [keys[key].eqNullSafe(col(name)) for key, name in key_aliases.items()],
            "left",
        )
        return col(match_col)

    def finish(self, /, **columns: Column) -> DataFrame:
        """Return the DataFrame with ``columns`` added or replaced and the temporary columns dropped."""
        return self.rows.withColumns(columns).drop(*self._working)


def utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")
