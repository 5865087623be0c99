"""Monthly report of delays and observed weather per airport, built only from the loaded history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, hour, trunc

from skyetl.cleaning.flights import SAMPLE_HISTORY
from skyetl.cleaning.monthly import MONTHLY_HISTORY
from skyetl.cleaning.stations import STATION_HISTORY
from skyetl.functions import is_true, alias_columns
from skyetl.operators.joins import lookup_join
from skyetl.plans.stations import is_bad_weather, nearest_stations
from skyetl.sinks.stores import Store

_AIRPORT_MONTH_KEY = ["airport_code", "month_start"]


def _aggregate_station_months(observations: DataFrame) -> DataFrame:
    observed_at = col("fecha_medicion")
    return (
        observations.groupBy(
            *alias_columns(
                station="estacion_m",
                day=observed_at.cast("date"),
                hour=hour(observed_at),
            )
        )
        .agg(bool_or(is_true(is_bad_weather())).alias("bad"))
        .groupBy("station", trunc("day", "month").alias("month_start"))
        .agg(*alias_columns(observed_hours=count("*"), bad_hours=count_if("bad")))
    )


def monthly_report(store: Store, airports: DataFrame) -> DataFrame:
    """Build a report with one row per airport and month in the monthly history.

    Arrival totals are joined with inbound sample flight metrics and the nearest station's observed
    and bad-weather hours. Where no rows match, counts are 0 and other aggregates are null.
    """
    monthly, flights, observations = (
        store.table(spec).read()
        for spec in (MONTHLY_HISTORY, SAMPLE_HISTORY, STATION_HISTORY)
    )
    arrivals = monthly.groupBy(
        *alias_columns(airport_code="codigo_aeropuerto", month_start="fecha")
    ).agg(
        *alias_columns(
            arrivals=F.sum("vuelos_llegados"),
            delayed_arrivals=F.sum("vuelos_retraso_15min"),
            weather_delay_min=F.sum("retrasos_clima"),
        )
    )
    sample_stats = flights.groupBy(
        *alias_columns(
            airport_code="codigo_aeropuerto_destino",
            month_start=trunc("fecha_vuelo", "month"),
        )
    ).agg(
        *alias_columns(
            sample_flights=count("*"), sample_avg_delay=avg("retraso_llegada")
        )
    )
    station_lookup = nearest_stations(airports, observations).select(
        "airport_code", "station"
    )
    weather = station_lookup.join(
        _aggregate_station_months(observations), "station"
    ).drop("station")
    report = lookup_join(
        arrivals.join(sample_stats, _AIRPORT_MONTH_KEY, "left"),
        station_lookup,
        ["airport_code"],
    )
    return report.join(weather, _AIRPORT_MONTH_KEY, "left").fillna(
        0, ["sample_flights", "observed_hours", "bad_hours"]
    )
