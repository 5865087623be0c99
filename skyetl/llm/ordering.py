"""Globally ordered prefix scans that avoid moving a DataFrame into a single partition.

Rows are range-partitioned, sorted and materialized. Each partition is then scanned independently,
starting from an aggregate of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from skyetl.functions import ColumnLike
from skyetl.llm.columns import TempColumnScope, unique_column_name
from skyetl.runtime import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def range_partition_and_store(
    df: DataFrame, order_by: Sequence[ColumnLike], row_id_col: str
) -> DataFrame:
    """Range-partition, sort and materialize ``df``, adding an increasing ``row_id_col`` that encodes the partition.

    Rows that tie on ``order_by`` are split by their input partition id, which is stable across task retries.
    """
    partitioned = df.withColumn(row_id_col, spark_partition_id()).repartitionByRange(
        *order_by, row_id_col
    )
    return materialize(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )


def range_partition_id(row_id_col: str) -> Column:
    """Extract the range partition id from a row id."""
    return shiftright(row_id_col, _ROW_BITS)


def aggregate_preceding_ranges(
    partitioned: DataFrame,
    row_id_col: str,
    agg_fn: Callable[[ColumnLike], Column],
    /,
    **values: Column,
) -> DataFrame:
    """For each ``range`` from ``range_partition_and_store``, aggregate ``values`` over all preceding ranges.

    The first range gets 0. The result has at most one row per shuffle partition, so it is broadcast.
    """
    totals = partitioned.groupBy(range_partition_id(row_id_col).alias("range")).agg(
        *[agg_fn(value).alias(name) for name, value in values.items()]
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = {
        name: coalesce(agg_fn(name).over(preceding_window), lit(0)) for name in values
    }
    return broadcast(totals.withColumns(prefix_aggregates))


def with_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers as ``output_col``, sorted by ``order_by``. Ties get distinct numbers."""
    row_id_col = unique_column_name(df, "place")
    partitioned = range_partition_and_store(df, order_by, row_id_col)
    scope = TempColumnScope(partitioned)
    offsets = scope.look_up(
        aggregate_preceding_ranges(partitioned, row_id_col, F.sum, rows=lit(1)),
        range=range_partition_id(row_id_col),
    )
    return scope.finish(
        **{output_col: offsets["rows"] + col(row_id_col).bitwiseAND(2**_ROW_BITS - 1)}
    ).drop(row_id_col)
