"""Time series window operations that avoid sorting all rows of a key in one task.

A single station or aircraft address may account for a large share of all rows. To limit skew,
windows are partitioned by key and time bucket. Dependencies across buckets are handled with a
small overlap or one summary row per bucket. Times are in microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from skyetl.functions.clock import time_bucket

# Bucket width as a multiple of the lookback, so a quarter of the rows are replicated.
_BUCKETS_PER_LOOKBACK = 4


def with_previous(
    df: DataFrame, key: Sequence[str], time: Column, columns: Sequence[str], within: int
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row.

    It is null if there is no such row or it is more than ``within`` older. Times must be unique
    within a key. Rows near the end of a bucket are replicated to the next so ``lag`` can read them.
    """
    bucket_width = _BUCKETS_PER_LOOKBACK * within
    ts = col("_at")
    bucketed = df.withColumn("_at", time).withColumn(
        "_slot",
        explode(
            sequence(
                time_bucket(ts, bucket_width), time_bucket(ts + within, bucket_width)
            )
        ),
    )
    window = Window.partitionBy(*key, "_slot").orderBy(ts)
    is_within_lookback = ts - lag(ts).over(window) <= within
    return (
        bucketed.withColumn(
            "previous", when(is_within_lookback, lag(struct(*columns)).over(window))
        )
        .filter(col("_slot") == time_bucket(ts, bucket_width))
        .drop("_at", "_slot")
    )


def assign_session_ids(
    segments: DataFrame, key: Sequence[str], start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Add a ``session`` ID that increments when the gap since the previous segment exceeds ``max_gap``.

    Each segment aggregates a key's rows over a time bucket no wider than ``max_gap``. Such a
    bucket cannot span two sessions, so only the segments need sorting, and their number per key
    depends on the time range rather than the row count.
    """
    window = Window.partitionBy(*key).orderBy("_start")
    is_new_session = col("_start") - lag(end).over(window) > max_gap
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        segments.withColumn("_start", start)
        .withColumn("_opens", is_new_session)
        .withColumn("session", count_if("_opens").over(running_window))
        .drop("_start", "_opens")
    )


def with_preceding_max(
    df: DataFrame,
    key: Sequence[str],
    position: str,
    value: str,
    block_widths: Sequence[int],
    output: str,
) -> DataFrame:
    """Add ``output``, the maximum ``value`` among the key's rows at a lower ``position``.

    This is a parallel prefix scan. Positions, which must be integers unique within a key, are
    partitioned into blocks. Each block is scanned independently and combined with a recursive
    scan of the block maxima that uses the remaining ``block_widths``. Keys must not be null.
    """
    if not block_widths:
        preceding_window = (
            Window.partitionBy(*key)
            .orderBy(position)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumn(output, F.max(value).over(preceding_window))

    block_column = f"_block{len(block_widths)}"
    carry_column = f"_carried{len(block_widths)}"
    bucketed = df.withColumn(block_column, time_bucket(position, block_widths[0]))
    block_maxima = bucketed.groupBy(*key, block_column).agg(F.max(value).alias(value))
    prefix_maxima = with_preceding_max(
        block_maxima, key, block_column, value, block_widths[1:], carry_column
    ).drop(value)
    return (
        with_preceding_max(bucketed, [*key, block_column], position, value, (), output)
        .join(prefix_maxima, [*key, block_column])
        .withColumn(output, greatest(output, carry_column))
        .drop(block_column, carry_column)
    )


def running_sums(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    value_columns: Sequence[str],
    bucket_width: int,
) -> DataFrame:
    """Return the cumulative sums of ``value_columns``, with one row per key and time.

    Each time bucket is summed independently, then offset by the key's earlier bucket totals. Keys must not be null.
    """
    sums = [F.sum(name).alias(name) for name in value_columns]
    increments = (
        df.groupBy(*key, time)
        .agg(*sums)
        .withColumn("_slot", time_bucket(time, bucket_width))
    )
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = struct(
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in value_columns
        ]
    )
    bucket_offsets = (
        increments.groupBy(*key, "_slot")
        .agg(*sums)
        .select(*key, "_slot", offset.alias("_carried"))
    )
    running_window = (
        Window.partitionBy(*key, "_slot")
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = [
        (F.sum(name).over(running_window) + col("_carried")[name]).alias(name)
        for name in value_columns
    ]
    return increments.join(bucket_offsets, [*key, "_slot"]).select(*key, time, *totals)
