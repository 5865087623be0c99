"""Column expressions. All run in the JVM, and none depends on ANSI mode or the session time zone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnLike) -> list[Column]:
    """Convert keyword arguments to aliased columns for ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def all_not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, [col(name).isNotNull() for name in column_names])


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()]
    )
