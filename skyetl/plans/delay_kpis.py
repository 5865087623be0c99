"""Delay KPIs by airport, airline, route and time.

``flights`` holds the latest version of each sample flight; ``raw_flights`` is the raw flight-level file.
Window functions run only on aggregated data, never on individual flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    desc,
    expr,
    grouping,
    rank,
    trunc,
    try_divide,
    unix_date,
    when,
)

from skyetl.cleaning.flights import parse_valid_flights, deduplicate_flights
from skyetl.functions import is_true, alias_columns, all_not_null
from skyetl.functions.delays import (
    arrival_day_offset,
    caused_by,
    clock_delay,
    partial_delay_aggregates,
    is_delayed,
    mean_delay_from_aggregates,
    merge_delay_aggregates,
    time_band,
)
from skyetl.functions.parsing import clock_on_date, strict_date, whole_number
from skyetl.operators.statistics import exact_percentiles, approx_percentiles

_ROUTE_COLUMNS = ("origin_airport", "dest_airport")
_DIMENSION_COLUMNS = (*_ROUTE_COLUMNS, "airline")
_GRAINS = {
    "airport": ["origin_airport"],
    "airline": ["airline"],
    "route": list(_ROUTE_COLUMNS),
}

# Maps the monthly file's delay cause columns to their equivalents in the flight table.
_CAUSE_MINUTES = {
    "carrier_delay": "retraso_aerolinea",
    "weather_delay": "retraso_clima",
    "nas_delay": "retraso_nas",
    "security_delay": "retraso_seguridad",
    "late_aircraft_delay": "retraso_aeronave_tardia",
}


def _grain() -> Column:
    """Label each row with its grouping set, to distinguish subtotals from groups with a null key."""
    return (
        when(grouping("dest_airport") == 0, "route")
        .when(grouping("origin_airport") == 0, "airport")
        .when(grouping("airline") == 0, "airline")
        .otherwise("total")
        .alias("grain")
    )


def delay_distribution(flights: DataFrame) -> DataFrame:
    """Compute exact arrival delay percentiles per airport, airline and route."""
    delay_column = "arrival_delay_min"
    histogram = (
        flights.filter(all_not_null(delay_column))
        .groupingSets(
            [[*columns, delay_column] for columns in _GRAINS.values()],
            *_DIMENSION_COLUMNS,
            delay_column,
        )
        .agg(_grain(), count("*").alias("count"))
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    return exact_percentiles(
        histogram, ["grain", *_DIMENSION_COLUMNS], delay_column, quantiles
    ).withColumnsRenamed(
        {"count": "flights", "minimum": "min_delay", "maximum": "max_delay"}
    )


def kpi_time_band(flights: DataFrame) -> DataFrame:
    """Compute delay KPIs per origin airport and time band (quarter of the day)."""
    return flights.groupBy(
        "origin_airport", time_band("scheduled_departure").alias("time_band")
    ).agg(
        *alias_columns(
            flights=count("*"),
            delayed_flights=count_if(is_delayed()),
            avg_arrival_delay=avg("arrival_delay_min"),
            avg_departure_delay=avg("departure_delay_min"),
            delay_rate=count_if(is_delayed()) / count("*"),
        )
    )


def kpi_levels(flights: DataFrame) -> DataFrame:
    """Roll up KPIs to network, airport, airline and route level in a single pass."""
    base_stats = flights.groupBy(*_DIMENSION_COLUMNS).agg(
        *partial_delay_aggregates(),
        count_if(is_delayed() & caused_by("WEATHER")).alias("weather_delayed"),
    )
    rollups = base_stats.groupingSets([[], *_GRAINS.values()], *_DIMENSION_COLUMNS).agg(
        _grain(),
        *merge_delay_aggregates(),
        F.sum("weather_delayed").alias("weather_delayed"),
    )
    return rollups.select(
        "grain",
        *_DIMENSION_COLUMNS,
        "flights",
        "delayed_flights",
        "weather_delayed",
        *alias_columns(
            avg_arrival_delay=mean_delay_from_aggregates(),
            delay_rate=col("delayed_flights") / col("flights"),
        ),
    )


def airport_rolling_delay(flights: DataFrame) -> DataFrame:
    """Compute delay metrics per airport, daily and over a trailing window of seven calendar days."""
    key = ("origin_airport", "flight_date")
    window_7d = (
        Window.partitionBy("origin_airport")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    daily_stats = (
        flights.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(*partial_delay_aggregates())
    )
    return daily_stats.select(
        *key,
        "flights",
        "delayed_flights",
        *alias_columns(
            avg_arrival_delay=mean_delay_from_aggregates(),
            flights_7d=F.sum("flights").over(window_7d),
            delayed_flights_7d=F.sum("delayed_flights").over(window_7d),
            avg_arrival_delay_7d=try_divide(
                F.sum("delay_sum").over(window_7d), F.sum("delay_count").over(window_7d)
            ),
        ),
    )


def route_airline_ranking(flights: DataFrame) -> DataFrame:
    """Rank the airlines on each route by on-time rate, then by flight count."""
    airline_stats = (
        flights.filter(all_not_null(*_DIMENSION_COLUMNS, "arrival_delay_min"))
        .groupBy(*_DIMENSION_COLUMNS)
        .agg(*alias_columns(flights=count("*"), punctual=count_if(~is_delayed())))
        .withColumn("on_time_rate", col("punctual") / col("flights"))
    )
    route_window = Window.partitionBy(*_ROUTE_COLUMNS)
    route_flights = F.sum("flights").over(route_window)
    return airline_stats.select(
        *_DIMENSION_COLUMNS,
        "flights",
        "on_time_rate",
        *alias_columns(
            route_on_time_rate=F.sum("punctual").over(route_window) / route_flights,
            route_share=col("flights") / route_flights,
            route_rank=rank().over(
                route_window.orderBy(desc("on_time_rate"), desc("flights"))
            ),
        ),
    )


def airport_year_over_year(facts: DataFrame) -> DataFrame:
    """Rank airports by monthly delay rate and add metrics for the same month of the prior year."""
    monthly_stats = (
        facts.filter((col("arr_flights") > 0) & all_not_null("arr_del15"))
        .groupBy("airport", "year", "month")
        .agg(
            *alias_columns(
                total_flights=F.sum("arr_flights"),
                delay_rate=F.sum("arr_del15") / F.sum("arr_flights"),
            )
        )
        .withColumn(
            "month_rank",
            rank().over(Window.partitionBy("year", "month").orderBy("delay_rate")),
        )
    )
    year = col("year").cast("bigint")
    prior_year_window = (
        Window.partitionBy("airport", "month").orderBy(year).rangeBetween(-1, -1)
    )
    return monthly_stats.select(
        "*",
        *alias_columns(
            prior_flights=F.max("total_flights").over(prior_year_window),
            prior_delay_rate=F.max("delay_rate").over(prior_year_window),
            prior_rank=F.max("month_rank").over(prior_year_window),
        ),
    )


def flights_monthly_rollup(raw_flights: DataFrame) -> DataFrame:
    """Roll up flights to monthly arrival statistics, summing delay minutes for delayed flights only."""
    flights = deduplicate_flights(
        raw_flights,
        "fecha_vuelo",
        "ciudad_destino",
        "aerolinea",
        "cancelado",
        "desviado",
        "retraso_llegada",
        *_CAUSE_MINUTES.values(),
    )
    is_arrival_delayed = is_delayed("retraso_llegada")

    def sum_if_delayed(name: str) -> Column:
        return F.sum(when(is_arrival_delayed, col(name)).otherwise(0))

    return flights.groupBy(
        *alias_columns(
            month_start=trunc("fecha_vuelo", "month"),
            destination_city="ciudad_destino",
            airline_name="aerolinea",
        )
    ).agg(
        *alias_columns(
            arr_flights=count("*"),
            arr_del15=count_if(is_arrival_delayed),
            arr_cancelled=count_if("cancelado"),
            arr_diverted=count_if("desviado"),
            arr_delay=sum_if_delayed("retraso_llegada"),
        ),
        *[
            sum_if_delayed(source).alias(name)
            for name, source in _CAUSE_MINUTES.items()
        ],
    )


def flight_clock_delays(raw_flights: DataFrame) -> DataFrame:
    """Derive delays from scheduled and actual times and flag mismatches with the reported delays."""
    delays = raw_flights.select(
        "seq_no",
        *alias_columns(
            derived_departure_delay=clock_delay(
                "scheduled_departure_time", "actual_departure_time"
            ),
            derived_arrival_delay=clock_delay(
                "scheduled_arrival_time", "actual_arrival_time"
            ),
            reported_departure_delay=whole_number("departure_delay_minutes"),
            reported_arrival_delay=whole_number("arrival_delay_minutes"),
        ),
    ).distinct()
    departure_mismatch = col("derived_departure_delay") != col(
        "reported_departure_delay"
    )
    arrival_mismatch = col("derived_arrival_delay") != col("reported_arrival_delay")
    return delays.withColumn(
        "disagrees", is_true(departure_mismatch | arrival_mismatch)
    )


def flight_dated_times(raw_flights: DataFrame) -> DataFrame:
    """Build scheduled and actual timestamps for flights with a valid date, handling date rollover.

    The history table uses the flight date for all four timestamps, so overnight flights there
    appear to arrive before they depart. Each timestamp stays in its airport's local time.
    """
    flight_date = strict_date("flight_date")
    one_minute = expr("INTERVAL 1 MINUTE")
    day_offset = arrival_day_offset(
        "scheduled_departure_time",
        "scheduled_arrival_time",
        whole_number("scheduled_elapsed_time_minutes"),
    )
    scheduled = raw_flights.withColumns(
        {
            "flight_date": flight_date,
            "scheduled_departure": clock_on_date(
                flight_date, "scheduled_departure_time"
            ),
            "scheduled_arrival": clock_on_date(
                date_add(flight_date, day_offset), "scheduled_arrival_time"
            ),
        }
    )

    def derive_actual_time(event: str) -> Column:
        delay = clock_delay(f"scheduled_{event}_time", f"actual_{event}_time")
        return (col(f"scheduled_{event}") + delay * one_minute).alias(f"actual_{event}")

    timestamps = (
        "scheduled_departure",
        derive_actual_time("departure"),
        "scheduled_arrival",
        derive_actual_time("arrival"),
    )
    return (
        scheduled.filter(all_not_null("flight_date"))
        .select("seq_no", "flight_date", *timestamps)
        .distinct()
    )


def delay_percentiles_approx(raw_flights: DataFrame) -> DataFrame:
    """Compute approximate arrival delay percentiles per origin city and month, per city, and overall."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        parse_valid_flights(raw_flights)
        .filter(all_not_null("retraso_llegada"))
        .withColumn("month_start", trunc("fecha_vuelo", "month"))
        .rollup("ciudad_origen", "month_start")
        .agg(
            count("*").alias("flights"),
            *approx_percentiles(col("retraso_llegada").cast("double"), quantiles),
        )
    )
