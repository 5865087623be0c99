"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from skyetl.reports import REPORTS
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.feeds import (
    aircraft_message,
    instant,
    make_state_vector,
    weather_message,
)
from tests.support.frames import with_seq_no, write_zone
from tests.support.odd_zone import AIRPORTS

STATION = {"station": "S1", "latitude": "40.8", "longitude": "-100"}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the test airports and the given tables."""
    return lambda name, **tables: collect_rows(
        REPORTS[name](spark, write_zone({"airports": AIRPORTS, **tables}, tmp_path))
    )


def january(day: int, *time_parts: int):
    return datetime(2023, 1, day, *time_parts) if time_parts else date(2023, 1, day)


def flights(columns: str, *rows: tuple) -> list[dict]:
    return with_seq_no(
        dict(zip(columns.split(), row, strict=True), flight_id=f"F{n}")
        for n, row in enumerate(rows)
    )


def topic(*values: str) -> list[tuple]:
    return [(offset, instant(0), value) for offset, value in enumerate(values)]


def test_storm_systems_link_neighbouring_airports_transitively(report):
    # HUB, MID and END lie in a line, with 89 km between adjacent airports.
    storms = [("HUB", 1), ("MID", 2), ("END", 3), ("HUB", 5), ("END", 5)]
    weather = with_seq_no(
        {"airport_code": code, "date": january(day), "storm_flag": 1}
        for code, day in storms
    )
    flight_rows = [
        ("HUB", january(1), 15),
        ("END", january(3), 14),
        ("HUB", january(2), 99),
    ]
    sample = flights("origin_airport flight_date arrival_delay_min", *flight_rows)
    assert sorted(
        report("storm_systems", weather_daily=weather, flight_sample=sample)
    ) == [
        (january(1), "HUB", january(3), 3, 3, 2, 1),
        (january(5), "END", january(5), 1, 1, 0, 0),
        (january(5), "HUB", january(5), 1, 1, 0, 0),
    ]


def test_on_time_takeoff_ends_delay_chain(report):
    delays = {0: 15, 500: 40, 1000: 20, 1500: 14, 2000: 60}
    timetable = [
        (scheduled_minute, "ZZZ1", "HUB", "TWN", instant(scheduled_minute), None)
        for scheduled_minute in delays
    ]
    takeoffs = [scheduled_minute + delay for scheduled_minute, delay in delays.items()]
    messages = [
        aircraft_message(
            make_state_vector("abc", time - 5, on_ground=True),
            make_state_vector("abc", time),
        )
        for time in takeoffs
    ]
    assert report(
        "knock_on_delay_chains", timetable=timetable, aircraft_messages=topic(*messages)
    ) == [("abc", instant(15), instant(1020), "HUB", "HUB", 3, 900, 3600)]


def test_episode_impact_counts_flights_during_episode_and_three_hour_recovery(report):
    snow_observation = STATION | {"hourly_present_weather_type": "SN"}
    observations = with_seq_no(
        snow_observation | {"date": f"2023-01-09T{hour}:00:00"} for hour in (10, 12)
    )
    delays = {
        (9, 59): 99,
        (10, 0): 30,
        (12, 0): 10,
        (12, 1): None,
        (15, 0): 15,
        (15, 1): 99,
    }
    sample = flights(
        "origin_airport scheduled_departure departure_delay_min",
        *[
            ("MID", january(9, *time_parts), delay)
            for time_parts, delay in delays.items()
        ],
    )
    assert sorted(
        report(
            "episode_flight_impact", station_hourly=observations, flight_sample=sample
        )
    ) == [
        ("MID", january(9, 10), january(9, 12), "during", 2, 1, 20.0),
        ("MID", january(9, 10), january(9, 12), "recovery", 2, 1, 15.0),
    ]


def test_coverage_counts_missing_days_per_year(report):
    days = [
        date(2020, 1, 1),
        date(2020, 1, 1),
        date(2020, 1, 2),
        date(2020, 3, 1),
        date(2020, 12, 30),
    ]
    weather = with_seq_no({"airport_code": "HUB", "date": day} for day in days)
    actual = report(
        "weather_coverage",
        weather_daily=weather,
        delay_monthly=with_seq_no([{"airport": "HUB"}]),
    )
    missing_year_rows = [
        ("HUB", year, 0, 365, date(year, 1, 1), 365)
        for year in (2019, 2021, 2022, 2023)
    ]
    assert_same_rows(
        actual, [("HUB", 2020, 4, 362, date(2020, 1, 3), 303), *missing_year_rows]
    )


def test_dashboard_shows_only_latest_live_state(report):
    base_row = {
        "year": 2023,
        "airport": "TWN",
        "carrier": "AA",
        "arr_delay": 100.0,
        "weather_delay": 10.0,
    }
    twn_coords = (40.05, -100.0)
    vectors = [
        make_state_vector("left", 0, twn_coords, True),
        make_state_vector("left", 5, twn_coords),
        make_state_vector("parked", -999, twn_coords, True),
    ]
    assert report(
        "airport_dashboard",
        delay_monthly=with_seq_no(
            base_row | {"month": month, "arr_flights": 10.0 * month, "arr_del15": 5.0}
            for month in (1, 3)
        ),
        aircraft_messages=topic(aircraft_message(*vectors)),
        weather_messages=topic(
            weather_message(10, twn_coords, "Rain"),
            weather_message(0, twn_coords, "Snow"),
        ),
    ) == [("TWN", "Hubton Town", 0.25, 0.1, instant(10), "medium", 1)]


def test_resilience_compares_airlines_at_same_airport_and_day(report):
    weather = with_seq_no(
        {"airport_code": code, "date": january(9), "conditions": "SNOW"}
        for code in ("HUB", "MID")
    )
    flight_rows = [
        ("AA", "HUB", 10),
        ("AA", "HUB", 30),
        ("BB", "HUB", 50),
        ("AA", "MID", 80),
        ("BB", "HUB", 2999),
    ]
    sample = flights(
        "airline origin_airport arrival_delay_min flight_date",
        *[(*row, january(9)) for row in flight_rows],
    )
    assert_same_rows(
        report(
            "airline_weather_resilience", weather_daily=weather, flight_sample=sample
        ),
        [
            ("AA", "high", 3, 2 / 3, 40.0, 2, -30.0),
            ("BB", "high", 1, 1.0, 50.0, 1, 30.0),
        ],
    )


def test_features_do_not_leak_future_data_or_target_flight(report):
    cutoff = january(9, 10)
    departures = [(cutoff + timedelta(hours=2), cutoff - timedelta(minutes=1), -100)]
    delays = {0: 99, 1: 10, 6 * 3600: 20, 6 * 3600 + 1: 99}
    departures += [
        (None, cutoff - timedelta(seconds=seconds_before), delay)
        for seconds_before, delay in delays.items()
    ]
    columns = "origin_airport scheduled_departure actual_departure departure_delay_min"
    sample = flights(columns, *[("HUB", *departure) for departure in departures])
    (features,) = report("predeparture_features", flight_sample=sample)
    assert features[1].isoformat() == "2023-01-09T16:00:00+00:00" and features[2:] == (
        2,
        15.0,
        0,
        None,
        0,
        None,
    )


def test_hourly_series_interpolates_short_gaps_independently_per_measure(report):
    readings = [
        ("2022-12-31T23:10", "1", "2"),
        ("2022-12-31T23:50", "3", None),
        ("2023-01-01T01:00", "999", None),
    ]
    readings += [("2023-01-01T02:00", "-1", None), ("2023-01-01T09:00", "5", "4")]
    observations = with_seq_no(
        STATION
        | {
            "date": f"{time}:00",
            "hourly_dry_bulb_temperature": temperature,
            "hourly_wind_speed": wind,
        }
        for time, temperature, wind in readings
    )
    assert [
        row[1:]
        for row in sorted(report("station_hourly_series", station_hourly=observations))
    ] == [
        (datetime(2022, 12, 31, 23), 2, 2.0, 2.0, None, 0),
        (january(1, 0), 0, 1.0, None, None, 1),
        (january(1, 1), 1, 0.0, None, None, 1),
        (january(1, 2), 1, -1.0, None, None, 0),
        (january(1, 9), 1, 5.0, 4.0, None, 0),
    ]
