"""Batch report entry points, each taking a SparkSession and a raw zone or its path.

Reports that persist tables write them to a new directory under the shared folder. The ``sql``
folder contains equivalent plain SQL queries for cross-checking the results.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyetl.cleaning.zone import Source, resolve_raw_zone
from skyetl.plans import (
    daily_weather,
    dashboard,
    delay_kpis,
    loads,
    network,
    releases,
    star_schema,
    stations,
    traffic,
)
from skyetl.runtime import new_scratch_path
from skyetl.sinks.partitioned import store_whole
from skyetl.sinks.stores import Lake

NEW_DELIVERIES_FROM = date(2024, 1, 1)


def airport_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate flights, delays and weather delay minutes per airport and month."""
    return dashboard.airport_kpi(resolve_raw_zone(spark, source).delay_monthly)


def carrier_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate flights and delays per carrier."""
    return dashboard.carrier_kpi(resolve_raw_zone(spark, source).delay_monthly)


def weather_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Compare weather delay minutes with total delay minutes per airport."""
    return dashboard.weather_kpi(resolve_raw_zone(spark, source).delay_monthly)


def flight_history_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the flight history on its coarse-grained key and count the records merged per key."""
    lake = Lake(spark, new_scratch_path(spark, "flight-history"))
    return loads.load_flights_with_merge_counts(
        resolve_raw_zone(spark, source).flight_records, lake
    )


def station_increment_merge(
    spark: SparkSession, source: Source, *, new_from: date = NEW_DELIVERIES_FROM
) -> DataFrame:
    """Load the earlier station deliveries, merge the new ones incrementally and count the changes."""
    reports = resolve_raw_zone(spark, source).station_hourly
    lake = Lake(spark, new_scratch_path(spark, "stations"))
    is_new = col("delivered_on") >= new_from
    loads.STATION_LOAD.upsert(reports.filter(~is_new), lake)
    return loads.merge_station_delivery(reports.filter(is_new), lake)


def airport_month_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh monthly airport totals with the latest release, rewriting only the affected partitions."""
    zone = resolve_raw_zone(spark, source)
    lake = Lake(spark, new_scratch_path(spark, "airport-months"))
    releases.refresh_airport_months(
        releases.store_history(zone.delay_monthly, lake), lake
    )
    return releases.refresh_airport_months(
        releases.apply_release(zone.cause_release, 1, lake), lake
    )


def star_schema_build(spark: SparkSession, source: Source) -> DataFrame:
    """Write and validate the nine star schema tables."""
    zone = resolve_raw_zone(spark, source)
    return star_schema.build_star_schema(
        zone.delay_monthly, zone.flight_sample, new_scratch_path(spark, "star-schema")
    )


def fact_flight_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Build monthly delay facts per airport and carrier."""
    return star_schema.fact_flight_delays(resolve_raw_zone(spark, source).facts)


def dim_airports(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest name for each airport code."""
    return star_schema.dim_airports(resolve_raw_zone(spark, source).delay_monthly)


def dim_airlines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest name for each carrier code."""
    return star_schema.dim_airlines(resolve_raw_zone(spark, source).delay_monthly)


def agg_airport_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute totals and weather impact per airport."""
    return star_schema.agg_airport_performance(resolve_raw_zone(spark, source).facts)


def agg_airline_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute totals, on-time rate and reliability per carrier."""
    return star_schema.agg_airline_performance(resolve_raw_zone(spark, source).facts)


def agg_monthly_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate network-wide flights and delay minutes per month."""
    return star_schema.agg_monthly_trends(resolve_raw_zone(spark, source).facts)


def agg_delay_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute delay minutes and percentage of the total for each of the five causes."""
    return star_schema.agg_delay_causes(resolve_raw_zone(spark, source).facts)


def agg_route_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate delays and their causes per route and airline."""
    return star_schema.agg_route_analysis(resolve_raw_zone(spark, source).flights)


def fact_flight_samples(spark: SparkSession, source: Source) -> DataFrame:
    """Return sample flights with a delay flag and a severity class."""
    return star_schema.fact_flight_samples(
        resolve_raw_zone(spark, source).flight_sample
    )


def delay_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact delay percentiles per airport, airline and route."""
    return delay_kpis.delay_distribution(resolve_raw_zone(spark, source).flights)


def kpi_time_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute delay KPIs per airport and time of day."""
    return delay_kpis.kpi_time_band(resolve_raw_zone(spark, source).flights)


def kpi_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Compute delay KPIs at network, airport, airline and route level."""
    return delay_kpis.kpi_levels(resolve_raw_zone(spark, source).flights)


def airport_rolling_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily and rolling seven-day delay metrics per airport."""
    return delay_kpis.airport_rolling_delay(resolve_raw_zone(spark, source).flights)


def route_airline_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the airlines on each route by on-time performance."""
    return delay_kpis.route_airline_ranking(resolve_raw_zone(spark, source).flights)


def airport_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each airport's monthly delay rank year over year."""
    return delay_kpis.airport_year_over_year(resolve_raw_zone(spark, source).facts)


def flights_monthly_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up flight-level records into monthly arrival statistics."""
    return delay_kpis.flights_monthly_rollup(
        resolve_raw_zone(spark, source).flight_records
    )


def flight_clock_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Compare delays derived from clock times with reported delays."""
    return delay_kpis.flight_clock_delays(
        resolve_raw_zone(spark, source).flight_records
    )


def flight_dated_times(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the dates of scheduled and actual times, handling flights that cross midnight."""
    return delay_kpis.flight_dated_times(resolve_raw_zone(spark, source).flight_records)


def delay_percentiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate delay percentiles per origin city and month, with rollups."""
    return delay_kpis.delay_percentiles_approx(
        resolve_raw_zone(spark, source).flight_records
    )


def flight_weather_join(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sample flight to the daily weather at its origin."""
    zone = resolve_raw_zone(spark, source)
    return daily_weather.flight_weather_join(zone.flights, zone.weather)


def route_weather_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate delays per route by storm location."""
    zone = resolve_raw_zone(spark, source)
    return daily_weather.route_weather_kpi(zone.flights, zone.weather)


def delay_by_condition(spark: SparkSession, source: Source) -> DataFrame:
    """Compare delays per weather condition with the same airports' clear-day baseline."""
    zone = resolve_raw_zone(spark, source)
    return daily_weather.delay_by_condition(zone.flights, zone.weather)


def airline_weather_resilience(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each airline's delay per weather risk level with competitors at the same airport and date."""
    zone = resolve_raw_zone(spark, source)
    return daily_weather.airline_weather_resilience(zone.flights, zone.weather)


def delay_histogram_by_condition(spark: SparkSession, source: Source) -> DataFrame:
    """Build a delay histogram for each weather condition."""
    zone = resolve_raw_zone(spark, source)
    return daily_weather.delay_histogram_by_condition(zone.flights, zone.weather)


def delay_weather_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between delay and each weather variable."""
    zone = resolve_raw_zone(spark, source)
    return daily_weather.delay_weather_correlation(zone.flights, zone.weather)


def cancellations_by_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cancellations and diversions per city on stormy, wet and dry days."""
    zone = resolve_raw_zone(spark, source)
    return daily_weather.cancellations_by_weather(
        zone.flight_records, zone.weather, zone.airports
    )


def station_latest_observation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each station's latest observation and its lag."""
    return stations.latest_observations(resolve_raw_zone(spark, source).station_reports)


def airport_nearest_station(spark: SparkSession, source: Source) -> DataFrame:
    """Find the nearest weather station to each airport."""
    zone = resolve_raw_zone(spark, source)
    return stations.nearest_stations(zone.airports, zone.observations)


def airport_daily_weather_build(spark: SparkSession, source: Source) -> DataFrame:
    """Write daily airport weather from the hourly station reports."""
    zone = resolve_raw_zone(spark, source)
    observations, station_lookup = stations.prepare_observations_and_links(zone)
    return store_whole(
        stations.airport_daily_weather(observations, station_lookup),
        new_scratch_path(spark, "daily-weather"),
    )


def departure_weather_asof(spark: SparkSession, source: Source) -> DataFrame:
    """Join each flight to the latest observation as of its scheduled departure."""
    zone = resolve_raw_zone(spark, source)
    observations, station_lookup = stations.prepare_departure_observations(zone)
    return stations.departure_weather(zone.flights, observations, station_lookup)


def delay_by_hourly_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate departure delays by the weather observed just before departure."""
    zone = resolve_raw_zone(spark, source)
    observations, station_lookup = stations.prepare_departure_observations(zone)
    return stations.delay_by_hourly_weather(zone.flights, observations, station_lookup)


def bad_weather_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Identify episodes of adverse flying weather at each station."""
    return stations.bad_weather_episodes(resolve_raw_zone(spark, source).observations)


def episode_flight_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate departure delays during and after each bad-weather episode."""
    zone = resolve_raw_zone(spark, source)
    observations, station_lookup = stations.prepare_observations_and_links(zone)
    return stations.episode_flight_impact(
        zone.flights, stations.bad_weather_episodes(observations), station_lookup
    )


def station_hourly_series(spark: SparkSession, source: Source) -> DataFrame:
    """Write each station's temperature, wind and visibility per hour, with short gaps filled."""
    return store_whole(
        stations.hourly_series(resolve_raw_zone(spark, source).observations),
        new_scratch_path(spark, "station-hours"),
    )


def station_climate_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the typical range of three measurements per station and calendar month."""
    return stations.station_climate(resolve_raw_zone(spark, source).observations)


def delay_spread_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank airports by the delay they propagate through the network."""
    return network.delay_spread_rank(resolve_raw_zone(spark, source).flights)


def storm_systems(spark: SparkSession, source: Source) -> DataFrame:
    """Identify storm systems across airports and days, and count the affected flights."""
    zone = resolve_raw_zone(spark, source)
    return network.storm_systems(zone.weather, zone.airports, zone.flights)


def aircraft_last_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five latest positions of each aircraft."""
    return traffic.latest_positions(resolve_raw_zone(spark, source).positions)


def knock_on_delay_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Find chains of late takeoffs where a delay propagates across an aircraft's consecutive legs."""
    zone = resolve_raw_zone(spark, source)
    return traffic.knock_on_chains(
        traffic.locate_positions(zone.positions, zone.airports), zone.timetable
    )


def airport_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Write a serving table with one row of historical delays and live status per airport."""
    zone = resolve_raw_zone(spark, source)
    rows = traffic.airport_dashboard(
        zone.facts, zone.positions, zone.live_reports, zone.airports
    )
    return store_whole(rows, new_scratch_path(spark, "airport-dashboard"))
