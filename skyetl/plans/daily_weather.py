"""Reports relating flight delays to daily weather.

``flights`` has one row per flight and ``weather`` has one row per airport and day. Reports that
only need flight totals pre-aggregate by airport and day before joining to the weather, so hub
airports do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    try_divide,
    when,
)

from skyetl.cleaning.flights import deduplicate_flights
from skyetl.functions import ColumnLike, alias_columns, all_not_null
from skyetl.functions.delays import (
    PLAUSIBLE_DELAY_RANGE_MIN,
    partial_delay_aggregates,
    mean_delay_from_aggregates,
    merge_delay_aggregates,
)
from skyetl.functions.weather import (
    PLAUSIBLE_RANGES,
    daily_risk,
    null_if_out_of_range,
    risk_level,
)
from skyetl.operators.joins import lookup_join
from skyetl.operators.statistics import correlation

_BUCKET_MINUTES = 15
_WEATHER_COLUMNS = (
    "temperature_c",
    "wind_speed_kt",
    "wind_direction_deg",
    "visibility_km",
    "precip_mm",
    "storm_flag",
    "conditions",
)


def with_weather(
    df: DataFrame, weather: DataFrame, *columns: ColumnLike, at: str = "origin_airport"
) -> DataFrame:
    """Left join the given weather ``columns`` on the airport column ``at`` and ``flight_date``."""
    weather_lookup = weather.select(
        col("airport_code").alias(at), col("date").alias("flight_date"), *columns
    )
    return lookup_join(df, weather_lookup, [at, "flight_date"])


def with_plausible_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Keep flights with a plausible arrival delay and add origin weather, nulling out-of-range values."""
    valid_flights = flights.filter(
        col("arrival_delay_min").between(*PLAUSIBLE_DELAY_RANGE_MIN)
    )
    weather_columns = [
        null_if_out_of_range(name).alias(name) for name in PLAUSIBLE_RANGES
    ]
    return with_weather(valid_flights, weather, *weather_columns, "storm_flag")


def flight_weather_join(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join flights to the daily weather at their origin; ``has_weather`` flags a match."""
    joined = with_weather(flights, weather, *_WEATHER_COLUMNS, lit(True).alias("found"))
    return joined.select(
        "flight_id",
        "airline",
        "origin_airport",
        "flight_date",
        "departure_delay_min",
        "arrival_delay_min",
        "delay_cause",
        all_not_null("found").alias("has_weather"),
        *_WEATHER_COLUMNS,
    )


def route_weather_kpi(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate delays by route and storm location: origin, destination, both, neither or unknown."""
    route_key = ("origin_airport", "dest_airport")
    daily_stats = (
        flights.filter(all_not_null(*route_key))
        .groupBy(*route_key, "flight_date")
        .agg(*partial_delay_aggregates())
    )
    has_storm = when(col("storm_flag").isin(0, 1), col("storm_flag") == 1)
    daily_stats = with_weather(
        daily_stats, weather, has_storm.alias("at_origin"), at="origin_airport"
    )
    daily_stats = with_weather(
        daily_stats, weather, has_storm.alias("at_destination"), at="dest_airport"
    )
    storm_location = (
        when(~all_not_null("at_origin", "at_destination"), "unknown")
        .when(col("at_origin") & col("at_destination"), "both")
        .when(col("at_origin"), "origin")
        .when(col("at_destination"), "destination")
        .otherwise("neither")
    )
    return (
        daily_stats.groupBy(*route_key, storm_location.alias("storm_at"))
        .agg(*merge_delay_aggregates())
        .select(
            *route_key,
            "storm_at",
            "flights",
            "delayed_flights",
            mean_delay_from_aggregates().alias("avg_arrival_delay"),
        )
    )


def delay_by_condition(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate delays by weather condition and storm flag.

    ``avg_clear_baseline`` is the mean clear-day delay at the same origin airports, weighted by
    flight count. It controls for airports that have high delays regardless of the weather.
    """
    condition_key = ("conditions", "storm_flag")
    daily_stats = flights.groupBy("origin_airport", "flight_date").agg(
        *partial_delay_aggregates()
    )
    airport_stats = (
        with_weather(daily_stats, weather, *condition_key)
        .groupBy("origin_airport", *condition_key)
        .agg(*merge_delay_aggregates())
    )
    clear_sum, clear_count = (
        F.sum(when(col("conditions") == "CLEAR", col(name))).over(
            Window.partitionBy("origin_airport")
        )
        for name in ("delay_sum", "delay_count")
    )
    weighted_baseline = try_divide(
        F.sum(col("baseline") * col("flights")),
        F.sum(when(all_not_null("baseline"), col("flights"))),
    )
    return (
        airport_stats.withColumn("baseline", try_divide(clear_sum, clear_count))
        .groupBy(*condition_key)
        .agg(*merge_delay_aggregates(), weighted_baseline.alias("avg_clear_baseline"))
        .select(
            *condition_key,
            "flights",
            "delayed_flights",
            *alias_columns(
                avg_arrival_delay=mean_delay_from_aggregates(),
                delay_rate=col("delayed_flights") / col("flights"),
            ),
            "avg_clear_baseline",
        )
    )


def airline_weather_resilience(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare each airline's delays with its competitors' at each weather risk level.

    ``excess_delay`` is the mean difference, in minutes, between a flight's arrival delay and the
    average for other airlines with the same origin and date. This controls for the airports an
    airline serves. ``compared_flights`` counts the flights that had such competitors.
    """
    airport_day_key = ("origin_airport", "flight_date")
    daily_stats = (
        flights.filter(
            all_not_null("airline", *airport_day_key)
            & col("arrival_delay_min").between(*PLAUSIBLE_DELAY_RANGE_MIN)
        )
        .groupBy("airline", *airport_day_key)
        .agg(*partial_delay_aggregates())
    )
    competitor_sum, competitor_count = (
        F.sum(name).over(Window.partitionBy(*airport_day_key)) - col(name)
        for name in ("delay_sum", "delay_count")
    )
    compared_flights = coalesce(
        F.sum(when(all_not_null("excess"), col("flights"))), lit(0)
    )
    return (
        with_weather(daily_stats, weather, risk_level(daily_risk()).alias("risk_level"))
        .filter(all_not_null("risk_level"))
        .withColumn(
            "excess",
            col("delay_sum")
            - col("flights") * try_divide(competitor_sum, competitor_count),
        )
        .groupBy("airline", "risk_level")
        .agg(
            *alias_columns(
                flights=F.sum("flights"),
                delay_rate=F.sum("delayed_flights") / F.sum("flights"),
                avg_arrival_delay=F.sum("delay_sum") / F.sum("flights"),
                compared_flights=compared_flights,
                excess_delay=try_divide(F.sum("excess"), compared_flights),
            )
        )
    )


def delay_histogram_by_condition(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Build a histogram of arrival delays in 15-minute buckets for each weather condition."""
    delay = col("arrival_delay_min")
    bucket_start = (delay - pmod(delay, lit(_BUCKET_MINUTES))).alias("bucket_start")
    daily_counts = (
        flights.filter(delay.isNotNull())
        .groupBy("origin_airport", "flight_date", bucket_start)
        .count()
    )
    histogram = (
        with_weather(daily_counts, weather, "conditions")
        .groupBy("conditions", "bucket_start")
        .agg(F.sum("count").alias("flights"))
    )
    running_window = Window.partitionBy("conditions").orderBy("bucket_start")
    total = F.sum("flights").over(
        running_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram.select(
        "*",
        *alias_columns(
            share=col("flights") / total,
            cumulative_share=F.sum("flights").over(running_window) / total,
        ),
    )


def delay_weather_correlation(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Correlate arrival delay with each weather variable, per airport and overall (null airport)."""
    pairs = (
        with_plausible_weather(flights, weather)
        .unpivot(
            ["origin_airport", "arrival_delay_min"],
            list(PLAUSIBLE_RANGES),
            "variable",
            "value",
        )
        .filter(all_not_null("value"))
    )
    return pairs.groupingSets(
        [["origin_airport", "variable"], ["variable"]], "origin_airport", "variable"
    ).agg(
        *alias_columns(
            pairs=count("*"), correlation=correlation("arrival_delay_min", "value")
        )
    )


def cancellations_by_weather(
    raw_flights: DataFrame, weather: DataFrame, airports: DataFrame
) -> DataFrame:
    """Aggregate cancellations, diversions and weather delay minutes by origin city and daily weather.

    Each day is classified as storm, wet or dry by the worst weather at any of the city's airports.
    """
    city_day_key = ["ciudad_origen", "fecha_vuelo"]
    worst_weather = when(bool_or(col("storm_flag") == 1), "storm").when(
        F.max("precip_mm") > 0, "wet"
    )
    city_weather = (
        weather.join(airports.select("airport_code", "city"), "airport_code")
        .groupBy(*alias_columns(ciudad_origen="city", fecha_vuelo="date"))
        .agg(worst_weather.otherwise("dry").alias("day_weather"))
    )
    measures = {
        "flights": count("*"),
        "cancelled": count_if("cancelado"),
        "weather_cancelled": count_if(col("codigo_cancelacion") == "B"),
        "diverted": count_if("desviado"),
        "weather_minutes": F.sum("retraso_clima"),
    }
    flights = deduplicate_flights(
        raw_flights,
        *city_day_key,
        "cancelado",
        "codigo_cancelacion",
        "desviado",
        "retraso_clima",
    )
    return (
        lookup_join(
            flights.groupBy(*city_day_key).agg(*alias_columns(**measures)),
            city_weather,
            city_day_key,
        )
        .groupBy(
            "ciudad_origen",
            coalesce("day_weather", lit("unknown")).alias("day_weather"),
        )
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
