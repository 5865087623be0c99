"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from skyetl.cleaning.zone import RawZone
from skyetl.learning.track_records import compute_recent_delay_stats
from skyetl.plans import (
    daily_weather,
    dashboard,
    delay_kpis,
    star_schema,
    stations,
    traffic,
)
from skyetl.quality import profiles
from skyetl.runtime import session_settings

# Operators that compare all row pairs, run Python UDFs, broadcast a table, or shuffle to a single partition.
UNSCALABLE_PLAN_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython|BroadcastExchange|Exchange SinglePartition"


def build_station_links(zone):
    return stations.nearest_stations(zone.airports, zone.observations)


def positions(zone):
    return traffic.locate_positions(zone.positions, zone.airports)


def build_located_reports(zone):
    return traffic.locate_reports(zone.live_reports, zone.airports)


def build_delay_estimates(zone):
    return traffic.delay_estimates(traffic.movements(positions(zone)), zone.timetable)


PLANS = {
    "distribution": lambda zone: delay_kpis.delay_distribution(zone.flights),
    "year_over_year": lambda zone: delay_kpis.airport_year_over_year(zone.facts),
    "route_weather": lambda zone: daily_weather.route_weather_kpi(
        zone.flights, zone.weather
    ),
    "by_condition": lambda zone: daily_weather.delay_by_condition(
        zone.flights, zone.weather
    ),
    "departure_weather": lambda zone: stations.departure_weather(
        zone.flights, zone.observations, build_station_links(zone)
    ),
    "episodes": lambda zone: stations.bad_weather_episodes(zone.observations),
    "coverage": lambda zone: profiles.weather_coverage(
        zone.delay_monthly, zone.weather_daily
    ),
    "live_kpi": lambda zone: traffic.airport_live_kpi(
        build_delay_estimates(zone), traffic.airport_risks(build_located_reports(zone))
    ),
    "exposure": lambda zone: traffic.weather_exposure(
        positions(zone), build_located_reports(zone), traffic.EventTimeWindows(30)
    ),
    "features": lambda zone: compute_recent_delay_stats(zone.flights, zone.airports),
    "hourly_series": lambda zone: stations.hourly_series(zone.observations),
    "pairs": lambda zone: traffic.position_weather_pairs(
        positions(zone), build_located_reports(zone)
    ),
}


@pytest.fixture
def zone(spark, zones):
    return RawZone(spark, zones["small"])


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PLANS)
def test_plans_avoid_unscalable_operators_with_auto_broadcast_disabled(
    spark, zone, plan_of, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.findall(UNSCALABLE_PLAN_PATTERN, plan_of(PLANS[name](zone)))


def test_weather_kpi_prunes_columns_and_shuffles_partial_sums_once(zone, plan_of):
    plan = plan_of(dashboard.weather_kpi(zone.delay_monthly))
    assert (
        "ReadSchema: struct<airport:string,airport_name:string,arr_delay:double,weather_delay:double>"
        in plan
    )
    assert re.findall(r"Exchange|partial_sum", plan) == [
        "Exchange",
        "partial_sum",
        "partial_sum",
    ]


def test_deduplicates_before_shuffle_and_pushes_down_null_key_filter(zone, plan_of):
    plan = plan_of(star_schema.agg_route_analysis(zone.flights))
    assert re.search(
        r"Exchange hashpartitioning\(flight_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "PushedFilters: [IsNotNull(flight_id)]" in plan


@pytest.mark.parametrize("decoded", ["positions", "live_reports"])
def test_message_json_is_parsed_once(zone, plan_of, decoded):
    assert plan_of(getattr(zone, decoded)).count("from_json(") == 1
