"""Lookup, salted, as-of and interval joins, all planned as equi-joins.

None of them forces a broadcast. Spark broadcasts a side whose estimated or measured size is
under its threshold and shuffles otherwise. Times are in microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyetl.functions import all_not_null
from skyetl.functions.clock import time_bucket


def lookup_join(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join to a table with one row per key; null keys never match.

    The lookup table has usually just been aggregated by the join key. Spark would then run that
    aggregation in the join's stage, where adaptive query execution (AQE) cannot split skewed
    partitions. Also joining on a hash of the key forces a separate shuffle, which AQE can split.
    """
    key_hash = xxhash64(*on)
    joined = df.withColumn("_digest", key_hash).join(
        lookup.withColumn("_digest", key_hash), ["_digest", *on], "left"
    )
    return joined.drop("_digest")


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Inner join that counts left rows per key and salts hot keys to spread them across tasks.

    AQE detects skew by input size, so it misses many-to-many keys whose output is far larger
    than their input. Right rows are replicated only for hot keys, once for every
    ``rows_per_task`` left rows.
    """
    salt_counts = left.groupBy(*on).agg(
        ceil(count("*") / rows_per_task).alias("_salts")
    )
    hot_keys = salt_counts.filter(col("_salts") > 1)
    num_salts = coalesce("_salts", lit(1))
    salted = lookup_join(left, hot_keys, on).withColumn(
        "_salt", pmod(xxhash64(*left.columns), num_salts)
    )
    replicated = lookup_join(right, hot_keys, on).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(_prevent_broadcast(replicated.drop("_salts")), [*on, "_salt"])
        .drop("_salt")
    )


def _prevent_broadcast(exploded: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because Spark's size estimate ignores the rows added by explode."""
    return exploded.hint("merge")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: Column,
    right_time: Column,
    back: int,
    ahead: int = 0,
) -> DataFrame:
    """Left join each row to the right row with the same key that is nearest in time.

    The right row may be up to ``back`` older or ``ahead`` newer, inclusive. Ties between an
    earlier and a later row are broken by the right table's other columns, ascending. The right
    table must have one row per key and time.

    To avoid generating candidate pairs, the distinct left timestamps are unioned with the right
    rows, a window per key and time bucket finds the nearest match, and the matches are joined
    back. Left rows that share a timestamp therefore cannot skew the window.
    """
    value_columns = [name for name in right.columns if name not in on]
    bucket_width = 4 * (back + ahead)
    ts = col("_at")

    left_with_ts = left.withColumn("_at", left_time)
    probes = (
        left_with_ts.select(*on, "_at")
        .distinct()
        .withColumn("_slot", time_bucket(ts, bucket_width))
    )
    candidates = right.withColumn("_at", right_time).filter(all_not_null(*on, "_at"))
    candidates = candidates.select(
        *on,
        "_at",
        struct("_at", *value_columns).alias("_offer"),
        explode(
            sequence(
                time_bucket(ts - ahead, bucket_width),
                time_bucket(ts + back, bucket_width),
            )
        ).alias("_slot"),
    )

    def find_nearest(sort_order: Column, tolerance: int) -> Column:
        window = (
            Window.partitionBy(*on, "_slot")
            .orderBy(sort_order, "_asks")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        candidate = last("_offer", ignorenulls=True).over(window)
        time_diff = F.abs(ts - candidate["_at"])
        fields = [candidate[name].alias(name) for name in value_columns]
        return when(
            time_diff <= tolerance, struct(time_diff.alias("_distance"), *fields)
        )

    nearest = find_nearest(ts.asc(), back)
    if ahead:
        nearest = least(nearest, find_nearest(ts.desc(), ahead))
    matches = (
        candidates.unionByName(probes, allowMissingColumns=True)
        .withColumn("_asks", col("_offer").isNull())
        .withColumn("_nearest", nearest)
        .filter(col("_asks") & col("_nearest").isNotNull())
        .select(
            *on, "_at", *[col("_nearest")[name].alias(name) for name in value_columns]
        )
    )
    return left_with_ts.join(matches, [*on, "_at"], "left").drop("_at")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    time: Column,
    start: Column,
    end: Column,
    slot_width: int,
    points_per_task: int | None = None,
) -> DataFrame:
    """Join each point to every interval with the same key that contains its time, bounds included.

    Intervals are exploded into time buckets of ``slot_width``, so a point is only compared with
    those in its own bucket. If many intervals overlap, set ``points_per_task`` to salt hot buckets.
    """
    bucketed_points = points.filter(all_not_null(*on)).withColumns(
        {"_at": time, "_slot": time_bucket(time, slot_width)}
    )
    buckets = sequence(
        time_bucket("_start", slot_width), time_bucket("_end", slot_width)
    )
    bucketed_intervals = intervals.withColumns(
        {"_start": start, "_end": end}
    ).withColumn("_slot", explode(buckets))
    if points_per_task:
        pairs = salted_join(
            bucketed_points, bucketed_intervals, [*on, "_slot"], points_per_task
        )
    else:
        pairs = bucketed_points.join(
            _prevent_broadcast(bucketed_intervals), [*on, "_slot"]
        )
    return pairs.filter(col("_at").between(col("_start"), col("_end"))).drop(
        "_at", "_start", "_end", "_slot"
    )
