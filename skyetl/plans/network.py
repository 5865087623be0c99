"""Graph analysis of delay propagation and storm systems across the airport network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lit,
    struct,
    unix_date,
    when,
)

from skyetl.functions import alias_columns
from skyetl.functions.delays import is_delayed
from skyetl.operators.graph import connected_components, page_rank
from skyetl.operators.spatial import join_within_distance
from skyetl.operators.timeline import assign_session_ids
from skyetl.runtime import materialize

STORM_RADIUS_KM = 100


def delay_spread_rank(flights: DataFrame) -> DataFrame:
    """Rank airports by the delay they propagate, directly and through other airports.

    Each delayed flight is an edge from its destination back to its origin, and ``score`` is the
    PageRank on that graph. Flights are aggregated to one weighted edge per route before iterating.
    """
    delayed = flights.filter(
        is_delayed() & (col("origin_airport") != col("dest_airport"))
    )
    edges = materialize(
        delayed.groupBy(
            *alias_columns(source="dest_airport", target="origin_airport")
        ).agg(count("*").alias("weight"))
    )
    delay_counts = (
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            *alias_columns(
                delayed_out=F.sum(
                    when(col("end") == "target", col("weight")).otherwise(0)
                ),
                delayed_in=F.sum(
                    when(col("end") == "source", col("weight")).otherwise(0)
                ),
            )
        )
    )
    return delay_counts.join(page_rank(edges), "node").withColumnRenamed(
        "node", "airport"
    )


def _storm_days(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Return storm days at known airports, sessionized into episodes of consecutive days.

    The ``spell`` column identifies an episode by its start date and airport. Sessionizing first
    means the connected components search only has to handle edges between airports.
    """
    epoch_day = unix_date("date")
    storm_days = weather.filter(col("storm_flag") == 1).join(
        airports, "airport_code", "left_semi"
    )
    first_date = F.min("date").over(Window.partitionBy("airport_code", "session"))
    return assign_session_ids(
        storm_days, ["airport_code"], epoch_day, epoch_day, max_gap=1
    ).select(
        "airport_code",
        "date",
        struct(
            *alias_columns(first_date=first_date, first_airport="airport_code")
        ).alias("spell"),
    )


def _storm_episode_edges(storm_days: DataFrame, airports: DataFrame) -> DataFrame:
    """Build edges between storm episodes that occur at neighbouring airports at most one day apart.

    In any such pair, the earlier episode is active on the later one's start date or the day
    before, so only the first day of each episode is needed on the left side of the join.
    """
    storm_airports = airports.join(storm_days, "airport_code", "left_semi").select(
        "airport_code", "lat", "lon"
    )
    candidates = storm_airports.toDF("neighbour", "neighbour_lat", "neighbour_lon")
    neighbours = join_within_distance(
        storm_airports,
        ("lat", "lon"),
        candidates,
        ("neighbour_lat", "neighbour_lon"),
        STORM_RADIUS_KM,
    ).filter(col("airport_code") != col("neighbour"))
    lookup_keys = (
        storm_days.filter(col("date") == col("spell.first_date"))
        .join(neighbours, "airport_code")
        .select(
            *alias_columns(source="spell", airport_code="neighbour"),
            explode(array("date", date_sub("date", 1))).alias("date"),
        )
    )
    return lookup_keys.join(storm_days, ["airport_code", "date"]).select(
        "source", *alias_columns(target="spell")
    )


def storm_systems(
    weather: DataFrame, airports: DataFrame, flights: DataFrame
) -> DataFrame:
    """Cluster airport storm days connected within 100 km and one day, and count departures per cluster."""
    storm_days = materialize(_storm_days(weather, airports))
    components = connected_components(
        _storm_episode_edges(storm_days, airports)
    ).withColumnRenamed("node", "spell")
    departures = flights.groupBy(
        *alias_columns(airport_code="origin_airport", date="flight_date")
    ).agg(*alias_columns(flights=count("*"), delayed_flights=count_if(is_delayed())))
    return (
        storm_days.join(components, "spell", "left")
        .join(departures, ["airport_code", "date"], "left")
        .withColumn("system", coalesce("component", "spell"))
        .groupBy("system.first_date", "system.first_airport")
        .agg(
            *alias_columns(
                last_date=F.max("date"),
                airport_count=count_distinct("airport_code"),
                storm_days=count("*"),
                flights=coalesce(F.sum("flights"), lit(0)),
                delayed_flights=coalesce(F.sum("delayed_flights"), lit(0)),
            )
        )
    )
