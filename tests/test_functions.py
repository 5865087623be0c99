"""Edge-case tests for column expressions, with ANSI mode on and off."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import to_json

from skyetl.functions import clock, delays, documents, geo, parsing, weather
from skyetl.runtime import session_settings
from tests.support.comparison import collect_rows
from tests.support.frames import create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper that asserts a column function maps each key of ``expected`` to its value."""

    def assert_outputs(column_func, input_types, expected):
        column_names = [f"argument{index}" for index in range(len(input_types))]
        ddl = ", ".join(
            f"{name} {data_type}"
            for name, data_type in zip(column_names, input_types, strict=True)
        )
        rows = [args if isinstance(args, tuple) else (args,) for args in expected]
        actual = [
            value
            for (value,) in collect_rows(
                create_df(spark, ddl, rows).select(column_func(*column_names))
            )
        ]
        rounded = [
            round(value, 4) if isinstance(value, float) else value for value in actual
        ]
        assert dict(zip(expected, rounded, strict=True)) == expected

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_outputs


def test_whole_number(check):
    valid = {
        "12": 12,
        "12.0": 12,
        "12.75": 12,
        "-12.75": -12,
        " +5 ": 5,
        ".5": 0,
        "-.5": 0,
        "1.": 1,
    }
    invalid = [
        "1e2",
        "1,020",
        "-",
        ".",
        "",
        "NaN",
        "1f",
        "12\n",
        "٣",
        "99999999999",
        None,
    ]
    check(parsing.whole_number, ["string"], valid | dict.fromkeys(invalid))


def test_reading(check):
    valid = {"12": 12.0, "-3.5": -3.5, ".5": 0.5, "7.": 7.0, "T": 0.001}
    invalid = [
        "12s",
        "VRB",
        " 12",
        "+5",
        "1e5",
        "-",
        "1.2.3",
        "1-2",
        "t",
        "",
        "*",
        None,
    ]
    check(parsing.reading, ["string"], valid | dict.fromkeys(invalid))


def test_duration_minutes(check):
    valid = {
        "01:15": 75.0,
        "00:00": 0.0,
        "-1:30": -30.0,
        "00:20:30": 20.0,
        " 2 : 3 ": 123.0,
        "1.5:0": 90.0,
    }
    check(
        parsing.duration_minutes,
        ["string"],
        valid | dict.fromkeys(["75", "01:", ":30", "-", "a:b", None]),
    )


def test_strict_date(check):
    invalid = [
        "2023-02-29",
        "2023-2-9",
        " 2024-02-29",
        "2024-02-29T00",
        "2024",
        "0000-01-01",
        None,
    ]
    check(
        parsing.strict_date,
        ["string"],
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_strict_wall_clock_preserves_time_in_dst_gap(check):
    invalid = [
        "2023-03-12 02:30:00",
        "2023-03-12T24:00:00",
        "2023-03-12T02:30",
        "2023-03-12T02:30:00Z",
        None,
    ]
    expected = {"2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30)} | dict.fromkeys(
        invalid
    )
    check(parsing.strict_wall_clock, ["string"], expected)


def test_clock_on_date(check):
    day = date(2023, 3, 12)
    invalid = [
        (day, "9:05"),
        (day, "24:00"),
        (day, "0930"),
        (day, "-"),
        (day, None),
        (None, "10:00"),
    ]
    expected = {(day, " 02:30 "): datetime(2023, 3, 12, 2, 30)} | dict.fromkeys(invalid)
    check(parsing.clock_on_date, ["date", "string"], expected)


def test_month_start(check):
    invalid = [(2023, 0), (2023, 13), (999, 1), (10000, 1), (None, 1), (2023, None)]
    check(
        clock.month_start,
        ["int", "int"],
        {(2023, 12): date(2023, 12, 1)} | dict.fromkeys(invalid),
    )


def test_time_bucket_floors_before_and_after_epoch(check):
    check(
        lambda micros: clock.time_bucket(micros, 10),
        ["bigint"],
        {-11: -2, -10: -1, -1: -1, 0: 0, 9: 0, 10: 1},
    )


def test_local_time_conversions_use_utc_offset_not_session_time_zone(check):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    utc_time = datetime(2023, 3, 11, 21, 0, tzinfo=timezone.utc)
    check(
        clock.to_instant,
        ["timestamp_ntz", "int"],
        {(dst_gap_time, 330): utc_time, (dst_gap_time, None): None},
    )
    check(
        clock.local_date,
        ["timestamp", "int"],
        {(utc_time, 179): date(2023, 3, 11), (utc_time, 180): date(2023, 3, 12)},
    )


def test_clock_delay_returns_shortest_signed_difference(check):
    expected = {
        ("23:50", "00:10"): 20,
        ("00:10", "23:50"): -20,
        ("00:00", "12:00"): 720,
        ("12:00", "00:00"): -720,
        ("00:00", "12:01"): -719,
        ("10:00", "-"): None,
    }
    check(delays.clock_delay, ["string", "string"], expected)


def test_arrival_day_offset_accounts_for_time_zones(check):
    expected = {
        ("10:00", "12:00", 120): 0,
        ("10:00", "09:50", 50): 0,
        ("23:00", "06:30", 270): 1,
        ("00:10", "23:55", 45): -1,
        ("22:00", "01:00", None): 1,
        (None, "01:00", 60): None,
    }
    check(delays.arrival_day_offset, ["string", "string", "int"], expected)


def test_severity(check):
    expected = {
        -5: "ON_TIME",
        14: "ON_TIME",
        15: "MINOR",
        44: "MINOR",
        45: "MODERATE",
        120: "SEVERE",
        None: None,
    }
    check(delays.severity, ["int"], expected)


def test_weather_type_code_uses_first_matching_rule(check):
    expected = {
        "TSRA BR": 1,
        "BR SN": 2,
        "FZFG": 3,
        "BR:1 TS": 4,
        "TS": 5,
        "ra": 0,
        "": 0,
        None: 0,
    }
    check(weather.weather_type_code, ["string"], expected)


def test_null_inputs_do_not_increase_risk_level(check):
    expected = {
        (None, None, None): "low",
        ("CLEAR", 7.9, 5.0): "low",
        ("RAIN", None, None): "medium",
        (None, 8.0, 1.6): "medium",
        ("SNOW", 0.0, 10.0): "high",
        (None, 15.0, None): "high",
        (None, None, 1.59): "high",
    }
    check(
        lambda *columns: weather.risk_level(weather.risk_from_conditions(*columns)),
        ["string", "double", "double"],
        expected,
    )


def test_distance_across_antimeridian_and_to_antipode(check):
    expected = {
        (0, 179.5, 0, -179.5): 111.1949,
        (0, 0, 0, 180): 20015.0868,
        (5, 5, 5, 5): 0.0,
        (0, None, 0, 0): None,
    }
    check(geo.distance_km, ["double"] * 4, expected)


def test_parse_json_object_nulls_malformed_documents_and_mistyped_fields(check):
    # The malformed documents are synthetic.
    mistyped = [
        '{"n": 71.0}',
        '{"n": "71"}',
        '{"n": 7e1}',
        '{"n": 9999999999}',
        '{"n": [1]}',
        '{"n": ""}',
        "{}",
    ]
    malformed = [
        '{"n": 71',
        '{"n": 71} x',
        '{"n": 71, "o": {"m": x}}',
        '{"n": 71, "p": NaN}',
        "{'n': 71}",
        "[71]",
        "",
    ]
    expected = (
        {' {"o": 5, "n": 71} ': '{"n":71}'}
        | dict.fromkeys(mistyped, "{}")
        | dict.fromkeys([*malformed, None])
    )
    check(
        lambda text: to_json(
            documents.parse_json_object(text, "n: int, o: struct<m: int>")
        ),
        ["string"],
        expected,
    )
