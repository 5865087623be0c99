"""Sync the reporting schema and the live airport KPIs to the dashboard's serving store."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from skyetl.cleaning.zone import RawZone
from skyetl.functions import alias_columns
from skyetl.plans.star_schema import build_star_schema, star_specs
from skyetl.runtime import materialize, run_concurrently
from skyetl.sinks.spec import TableSpec
from skyetl.sinks.stores import Store
from skyetl.sources.topics import Topic
from skyetl.streaming.runner import AVAILABLE_NOW, TriggerPolicy, await_all_termination
from skyetl.streaming.speed_layer import SpeedLayer
from skyetl.streaming.views import AIRPORT_KPI


def publish(
    zone: RawZone,
    aircraft: Topic,
    weather: Topic,
    folder: str,
    store: Store,
    trigger_policy: TriggerPolicy = AVAILABLE_NOW,
) -> None:
    """Refresh the ten serving tables; intermediate tables and checkpoints are stored under ``folder``.

    The reporting tables are overwritten once validated. Live KPIs are upserted and deleted by
    key in each batch. Publishing is idempotent, so an interrupted run can be retried.
    """
    layer = SpeedLayer(zone.spark, folder, [AIRPORT_KPI], zone, store=store)
    jobs = {
        "schema": partial(
            build_star_schema, zone.delay_monthly, zone.flight_sample, folder, store
        ),
        "live": lambda: await_all_termination(
            layer.start(aircraft, weather, trigger_policy)
        ),
    }
    run_concurrently(zone.spark, jobs)


def snapshot_served_keys(spark: SparkSession, store: Store) -> DataFrame:
    """Materialize a snapshot of the ``table_name``, ``key`` and ``flights`` of every row in the serving tables."""

    def read_keys(table_name: str, spec: TableSpec) -> DataFrame:
        count_columns = [
            col(column)
            for column in ("total_flights", "movements")
            if column in spec.names
        ]
        key = to_json(struct(*spec.key))
        flights = coalesce(*count_columns, lit(None)).cast("double")
        return (
            store.table(spec)
            .read()
            .select(
                *alias_columns(table_name=lit(table_name), key=key, flights=flights)
            )
        )

    serving_specs = {spec.name: spec for spec in star_specs(spark)} | {
        "live_airport_kpi": AIRPORT_KPI.table
    }
    # Add a null-key placeholder row per table so that empty tables also appear in the snapshot.
    placeholders = spark.range(1).select(
        explode(lit(list(serving_specs))).alias("table_name")
    )
    served_keys = reduce(
        DataFrame.unionByName, map(read_keys, serving_specs, serving_specs.values())
    )
    return materialize(served_keys.unionByName(placeholders, allowMissingColumns=True))


def diff_snapshots(first_snapshot: DataFrame, final_snapshot: DataFrame) -> DataFrame:
    """Summarize the per-table differences between two ``snapshot_served_keys`` results."""
    is_final = col("is_final")
    snapshots = first_snapshot.withColumn("is_final", lit(False)).unionByName(
        final_snapshot.withColumn("is_final", lit(True))
    )
    key_counts = snapshots.groupBy("table_name", "key").agg(
        *alias_columns(
            before=count(when(~is_final, col("key"))),
            after=count(when(is_final, col("key"))),
            flights=F.sum(when(is_final, col("flights"))),
        )
    )
    return key_counts.groupBy("table_name").agg(
        *alias_columns(
            rows_first=F.sum("before"),
            inserted=count_if(col("after") > col("before")),
            removed=count_if(col("after") < col("before")),
            rows_final=F.sum("after"),
            flights_final=F.sum("flights"),
        )
    )
