"""A small raw zone of edge-case rows. All data, including the corrupted messages, is synthetic.

Values are sampled from short lists and timestamps from coarse intervals, so that corrections, ties
and boundary values are common. The data is skewed: one airport, station and aircraft account for
about half of the rows. Coordinates lie on both sides of the antimeridian and near the pole, and the
dates include both daylight saving transitions of the session time zone.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import date, datetime, time, timedelta

from skyetl.functions.delays import CAUSE_COLUMNS
from skyetl.sources.raw import FLIGHT_RECORDS, STATION_HOURLY
from tests.support.feeds import (
    MIDNIGHT_EPOCH_SECONDS,
    aircraft_message,
    instant,
    make_state_vector,
    weather_message,
)

AIRPORTS = [
    ("HUB", 'Hub "Central", Süd', "Hubton, ZZ", 40.0, -100.0, -360),
    ("TWN", "Hubton Town", "Hubton, ZZ", 40.05, -100.0, -360),
    ("MID", "Midway", "Midton, ZZ", 40.8, -100.0, -360),
    ("END", "Line End", None, 41.6, -100.0, -300),
    ("TIE", "Twin One", "Twinton, ZZ", -30.0, 20.0, 330),
    ("TIF", "Twin Two", "Twinton, ZZ", -30.0, 20.0, 330),
    ("EST", "Date Line East", "Lineton, ZZ", 10.0, 179.99, 720),
    ("WST", "Date Line West", "Lineton, ZZ", 10.0, -179.5, -720),
    ("POL", "Pole", "Polton, ZZ", 89.98, 0.0, 0),
]

_CODES = ["HUB"] * 9 + [
    "TWN",
    "MID",
    "END",
    "TIE",
    "EST",
    "WST",
    "POL",
    "hub",
    " HUB",
    "XXX",
    None,
]
_CARRIERS = ["AA", "AA", "BB", "BB", "CC", "aa", None]
_DAYS = [
    date(2022, 12, 31),
    *(date(2023, 1, day) for day in (1, 2, 4)),
    date(2023, 3, 12),
    date(2023, 11, 5),
]
_DELAYS = [
    -999,
    -121,
    -120,
    -16,
    -1,
    0,
    3,
    14,
    15,
    29,
    30,
    44,
    45,
    119,
    120,
    2880,
    2999,
    None,
]
_READINGS = [
    "0",
    "1.5",
    "1.6",
    "4.99",
    "5",
    "15",
    "-60.5",
    ".5",
    "7.",
    "T",
    "12s",
    "VRB",
    "-",
    "1.2.3",
    " 12",
    None,
]
_CLOCKS = [
    "00:00",
    "00:10",
    "02:30",
    "12:00",
    "12:01",
    " 23:50 ",
    "23:59",
    "9:05",
    "24:00",
    "0930",
    "-",
    None,
]
_MINUTES = [
    "0",
    "14",
    "15",
    "-7",
    "+20",
    " 600 ",
    "12.75",
    "-.5",
    "1e2",
    "1,020",
    "-",
    None,
]
_DURATIONS = [
    "00:00",
    "00:45",
    "1:05",
    "-1:30",
    "00:20:30",
    " 2 : 3 ",
    "75",
    "01:",
    "-",
    None,
]
_COORDINATES = [(40.0, -100.0)] * 7 + [
    (40.01, -100.0),
    (40.04, -100.0),
    (-30.0, 20.0),
    (10.0, -179.99),
    (89.99, 180.0),
]
_UNMATCHED_COORDINATES = [(0.0, 0.0), (999, 10.0), (None, 10.0), (20.0, None)]
_STATIONS = {
    "S1": [("40.1", "-100.0")] * 4
    + [("40.6", "-100.0"), ("999.9", "-100.0"), (None, None)],
    "S2": [("10.0", "-179.9")],
    "S3": [("89.9", "180")],
    "S4": [("-30.1", "20")],
    "S5": [("-30.1", "20")],
    "S6": [("M", "M")],
}
_MALFORMED_MESSAGES = [
    None,
    "",
    "not json",
    "[1, 2]",
    "null",
    '{"error": "too many requests"}',
]

Draw = Callable[[list], object]


def _generate_records_with_duplicates(
    draw: Draw, count: int, make_record: Callable[[Draw], dict]
) -> list[dict]:
    """Generate records in descending ``seq_no`` order and append a duplicate of every ninth one."""
    rows = [{"seq_no": 3 * index, **make_record(draw)} for index in range(count, 0, -1)]
    return rows + rows[::9]


def _half_hour(draw: Draw) -> datetime:
    return datetime.combine(draw(_DAYS), time()) + timedelta(
        minutes=30 * draw([*range(16), 46, 47])
    )


def _station_report(draw: Draw) -> dict:
    station = draw(["S1"] * 5 + list(_STATIONS))
    latitude, longitude = draw(_STATIONS[station])
    return {
        name: draw(_READINGS)
        for name in STATION_HOURLY.types
        if name.startswith("hourly_")
    } | {
        "delivered_on": draw([date(2023, 12, 31), date(2024, 1, 1)]),
        "station": draw([station] * 12 + [f" {station} ", None]),
        "date": draw(
            [_half_hour(draw).isoformat()] * 30
            + ["2023-02-30T00:00:00", "2023-01-01 10:00:00", None]
        ),
        "name": draw([' FIELD "A", ZZ ', "FIELD B", None]),
        "latitude": latitude,
        "longitude": longitude,
        "hourly_present_weather_type": draw(
            [None] * 6 + ["-RA:02 BR:1", "TSRA", "TS", "SN", "FG", "BR", "ra"]
        ),
    }


def _flight_record(draw: Draw) -> dict:
    cities = ["Hubton, ZZ"] * 4 + [
        " Hubton, ZZ ",
        "hubton, zz",
        "Lineton, ZZ",
        " ",
        None,
    ]
    by_suffix = {"_time": _CLOCKS, "_minutes": _MINUTES, "_hh_mm": _DURATIONS}
    columns = FLIGHT_RECORDS.types
    return {
        name: draw(values)
        for suffix, values in by_suffix.items()
        for name in columns
        if name.endswith(suffix)
    } | {
        "airline_name": draw(["Air A", "Air A", " Air A", "air a", "Air B", " ", None]),
        "origin_city": draw(cities),
        "destination_city": draw(cities),
        "diverted_flag": draw(["Diverted", "Not Diverted", "diverted", None]),
        "cancelled_flag": draw(
            ["Cancelled", "Not Cancelled", "Not Cancelled", "not cancelled", None]
        ),
        "cancellation_code": draw(["A", "B", "b", None]),
        "flight_date": draw(
            [*map(str, _DAYS * 3), "2023-02-30", "2023-1-5", " 2023-01-01", None]
        ),
    }


def _sample_flight(draw: Draw) -> dict:
    departure = draw(
        [_half_hour(draw)] * 15
        + [datetime(2023, 12, 31, 17, 59), datetime(2023, 12, 31, 18)]
    )
    return {
        "flight_id": draw([f"F{draw(range(300))}"] * 20 + [None]),
        "airline": draw([*_CARRIERS, "HUB"]),
        "origin_airport": draw([*_CODES, "NEW"]),
        "dest_airport": draw([*_CODES[7:], "AA"]),
        "flight_date": draw([departure.date()] * 15 + [None]),
        "scheduled_departure": draw([departure] * 15 + [None]),
        "actual_departure": departure + timedelta(microseconds=1),
        "actual_arrival": draw(
            [departure + timedelta(minutes=minutes) for minutes in (-1, 0, 90, 90, 90)]
            + [None]
        ),
        "departure_delay_min": draw(_DELAYS),
        "arrival_delay_min": draw(_DELAYS),
        "delay_cause": draw(["WEATHER", "CARRIER", "weather", None]),
    }


def _monthly_record(draw: Draw, years: tuple[int, ...] = (2021, 2022, 2023)) -> dict:
    return {
        name: draw([0.0, 2.5, 30.0, 400.0, -10.0, None])
        for name in (*CAUSE_COLUMNS.values(), "arr_delay")
    } | {
        "year": draw([*years * 6, 23, None]),
        "month": draw([1, 12] * 6 + [0, 13, None]),
        "airport": draw(_CODES),
        "airport_name": draw(['Hub "Central", Süd', " Padded ", None]),
        "carrier": draw(_CARRIERS),
        "carrier_name": draw(["Air A", "Air A, Inc.", None]),
        "arr_flights": draw([0.0, 8.0, 16.0, 100.75, None]),
        "arr_del15": draw([0.0, 2.0, 4.0, 20.5, None]),
        "arr_cancelled": draw([0.0, 1.0, None]),
        "arr_diverted": draw([0.0, -1.5, None]),
        "avg_arr_delay_min": draw([0.0, 12.25, None]),
        "pct_arr_del15": draw([0.1, 0.25, None]),
    }


def _weather_day(draw: Draw) -> dict:
    return {
        "airport_code": draw(_CODES[6:]),
        "date": draw(
            [*_DAYS * 3, date(2020, 2, 29), date(2023, 12, 31), date(2024, 1, 1), None]
        ),
        "temperature_c": draw([-60.0, 0.5, 7.0, 20.0, 999.9, None]),
        "wind_speed_kt": draw([0.0, 5.0, 15.5, 15.6, 29.2, 150.0, -1.0, None]),
        "wind_direction_deg": draw([0, 270, None]),
        "visibility_km": draw([1.5, 1.6, 5.0, 10.0, 16.0, 100.0, 999.9, None]),
        "precip_mm": draw([0.0, 0.0, 9.9, 10.0, -1.0, None]),
        "storm_flag": draw([0, 0, 1, 1, 1, 2, None]),
        "conditions": draw(
            [
                "CLEAR",
                "CLEAR",
                " clear ",
                "STORM",
                "storm",
                "RAIN",
                "SNOW",
                "DUST",
                None,
            ]
        ),
    }


def _weather_corrections(draw: Draw) -> list[dict]:
    """Generate late-arriving corrections that give HUB enough valid weather days to fit a regression."""
    return [
        _weather_day(draw)
        | {"seq_no": 1000 + index, "airport_code": "HUB", "date": day}
        | {
            "precip_mm": index % 2 * 12.0,
            "wind_speed_kt": index * index * 2.0,
            "visibility_km": 1.0 + 3 * index,
        }
        for index, day in enumerate(_DAYS[1:])
    ]


def _state_vector(draw: Draw, minutes: int) -> object:
    state = make_state_vector(
        draw(["000000"] * 5 + ["aaaaaa", "aaaaaa", "AAAAAA", "bbbbbb", None]),
        minutes - draw([0, 0, 0, 10, 180]),
        at=draw(_COORDINATES * 2 + _UNMATCHED_COORDINATES),
        on_ground=draw([True, False] * 5 + ["true", "n/a", None]),
        callsign=draw(["ZZZ1    "] * 8 + ["ZZZ2", "        ", None]),
        altitude=draw([100, 2500.5, "300.5", "n/a", None]),
    )
    state[3] = draw([state[3]] * 20 + [state[3] + 0.9, str(state[3]), "n/a", None])
    return draw([state] * 30 + [state[:7], state[:2], [], None])


def _aircraft_value(draw: Draw, minutes: int) -> str | None:
    vectors = [_state_vector(draw, minutes) for _ in range(draw(range(1, 5)))]
    message = aircraft_message(*vectors, minutes=minutes - draw([0, 0, 0, 10, 11, 200]))
    empty_messages = [
        json.dumps({"time": MIDNIGHT_EPOCH_SECONDS, "states": states})
        for states in (None, [])
    ]
    return draw(
        [message] * 40
        + [message[:-1], f"{message} and more", *empty_messages, *_MALFORMED_MESSAGES]
    )


def _weather_value(draw: Draw, minutes: int) -> str | None:
    bad_fields = [
        {"dt": None},
        {"dt": MIDNIGHT_EPOCH_SECONDS + 0.5},
        {"coord": None},
        {"weather": []},
        {"wind": "n/a"},
    ]
    fields = {
        "main": {
            "temp": draw([280.5, 274, 7.5, "n/a", None]),
            "humidity": draw([71, 71.0, "71"]),
        },
        "visibility": draw([1599, 1600, 4999, 5000, 10000, 10000, 10000.0, None]),
        "wind": {"speed": draw([0, 2.5, 2.5, 7.99, 8, 15, "15", None]), "gust": 20.5},
        **draw([{}, {}, {"rain": {"1h": 0.25}}, {"snow": {"1h": 2}}]),
        **draw([{}] * 25 + bad_fields),
    }
    condition = draw(
        ["Clear"] * 4
        + ["Clouds", "Rain", "Snow", "Thunderstorm", " thunderstorm", None]
    )
    message = weather_message(
        minutes - draw([0, 0, 0, 10, 180]),
        draw(_COORDINATES[4:] * 2 + _UNMATCHED_COORDINATES),
        condition,
        **fields,
    )
    return draw([message] * 40 + [message[:-1], *_MALFORMED_MESSAGES])


def _generate_messages(
    draw: Draw, count: int, make_value: Callable[[Draw, int], str | None]
) -> list[tuple]:
    """Generate twelve hours of messages around midnight, with large offset gaps and some out-of-order arrivals."""
    rows = []
    for index in range(count):
        minutes = 10 * (72 * index // count) - 300
        rows.append(
            (
                index * 50_000,
                instant(minutes + draw([0, 0, 0.0125, 10, 70])),
                make_value(draw, minutes),
            )
        )
    return rows


def _leg(draw: Draw, leg_id: int) -> tuple:
    departure, arrival = (
        draw([instant(100 * draw(range(-5, 4)))] * 10 + [None]) for _ in range(2)
    )
    return (
        leg_id,
        draw(["ZZZ1"] * 4 + ["ZZZ2", None]),
        draw(_CODES),
        draw(_CODES),
        departure,
        arrival,
    )


def build_edge_case_tables() -> dict[str, list]:
    """Return deterministic rows for every raw dataset, keyed by dataset name."""
    draw = random.Random(7).choice
    return {
        "airports": AIRPORTS,
        "station_hourly": _generate_records_with_duplicates(draw, 300, _station_report),
        "flight_records": _generate_records_with_duplicates(draw, 200, _flight_record),
        "flight_sample": _generate_records_with_duplicates(draw, 500, _sample_flight),
        "delay_monthly": _generate_records_with_duplicates(draw, 250, _monthly_record),
        "cause_release": _generate_records_with_duplicates(
            draw, 60, lambda draw: _monthly_record(draw, (2023, 2024))
        ),
        "weather_daily": _generate_records_with_duplicates(draw, 220, _weather_day)
        + _weather_corrections(draw),
        "aircraft_messages": _generate_messages(draw, 160, _aircraft_value),
        "weather_messages": _generate_messages(draw, 120, _weather_value),
        "timetable": [_leg(draw, leg_id) for leg_id in range(30, 0, -1)],
    }
