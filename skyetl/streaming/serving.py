"""Lambda serving layer: a batch view before a cut-off and a speed view from then on, merged on read.

Both views store sums and counts rather than averages, so they can be merged exactly.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from skyetl.functions import alias_columns, all_not_null
from skyetl.functions.clock import HOUR, floor_timestamp, to_instant
from skyetl.functions.delays import is_delayed
from skyetl.plans.traffic import is_late
from skyetl.sinks.deltas import DeltaTable
from skyetl.sinks.partitioned import PartitionedTable
from skyetl.sinks.spec import TableSpec, by_day, derived_table_spec, unpartitioned
from skyetl.streaming.incremental import ViewInput, LiveView
from skyetl.streaming.views import DELAY_ESTIMATES, REST_OF_HOUR

DEFAULT_CUT_OFF = datetime(2024, 1, 1, tzinfo=timezone.utc)

_MEASURES_SCHEMA = "flights bigint, delayed_flights bigint, delay_sum_min double"

BATCH_VIEW = TableSpec(
    name="analytics_departures_batch",
    description="Historic departures and their delay per airport, up to the cut-off",
    columns=f"airport_code string, {_MEASURES_SCHEMA}",
    partitioning=unpartitioned(),
    key=("airport_code",),
)


def _aggregate_live_departures(estimates: DataFrame) -> DataFrame:
    return (
        estimates.filter(
            (col("movement") == "takeoff") & all_not_null("scheduled_time")
        )
        .groupBy(
            "airport_code",
            floor_timestamp("movement_time", HOUR).alias("window_start"),
            "scheduled_time",
        )
        .agg(
            *alias_columns(
                flights=count("*"),
                delayed_flights=count_if(is_late()),
                delay_sum_min=F.sum("delay_seconds") / 60,
            )
        )
    )


# Keep the scheduled time so the cut-off can advance without replaying the stream.
SPEED_VIEW = LiveView(
    derived_table_spec(
        name="analytics_departures_speed",
        description="Live departures and their delay per airport, hour and scheduled time",
        columns=f"airport_code string, window_start timestamp, scheduled_time timestamp, {_MEASURES_SCHEMA}",
        partitioning=by_day("window_start"),
        key=("airport_code", "window_start", "scheduled_time"),
    ),
    _aggregate_live_departures,
    inputs=(ViewInput(DELAY_ESTIMATES, ahead=REST_OF_HOUR),),
    per="airport_code",
)


def write_batch_view(
    flights: DataFrame, airports: DataFrame, folder: str, cut_off: datetime
) -> None:
    """Overwrite the batch view with per-airport totals of flights scheduled to depart before the cut-off."""
    utc_offsets = airports.select(
        col("airport_code").alias("origin_airport"), "utc_offset_min"
    )
    departures = (
        flights.filter(all_not_null("departure_delay_min"))
        .join(utc_offsets, "origin_airport")
        .filter(to_instant("scheduled_departure", "utc_offset_min") < cut_off)
        .groupBy(col("origin_airport").alias("airport_code"))
        .agg(
            *alias_columns(
                flights=count("*"),
                delayed_flights=count_if(is_delayed("departure_delay_min")),
                delay_sum_min=F.sum("departure_delay_min").cast("double"),
            )
        )
    )
    PartitionedTable(flights.sparkSession, folder, BATCH_VIEW).overwrite(departures)


def read_departure_delays(
    spark: SparkSession, folder: str, cut_off: datetime
) -> DataFrame:
    """Merge both stored views into departure delays per airport; ``cut_off`` must match the batch view's."""
    batch_view = PartitionedTable(spark, folder, BATCH_VIEW).read()
    speed_view = (
        DeltaTable(spark, folder, SPEED_VIEW.table)
        .read()
        .filter(col("scheduled_time") >= cut_off)
    )
    is_live = all_not_null("scheduled_time")
    return (
        batch_view.unionByName(speed_view, allowMissingColumns=True)
        .groupBy("airport_code")
        .agg(
            *alias_columns(
                batch_flights=F.sum(when(is_live, 0).otherwise(col("flights"))),
                speed_flights=F.sum(when(is_live, col("flights")).otherwise(0)),
                delayed_flights=F.sum("delayed_flights"),
                avg_delay_min=F.sum("delay_sum_min") / F.sum("flights"),
            )
        )
    )
