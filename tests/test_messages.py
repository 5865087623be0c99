"""Tests for decoding live feed messages. The malformed messages are synthetic."""

import json

import pytest

from skyetl.cleaning.messages import (
    LIVE_POSITIONS,
    LIVE_REPORTS,
    aircraft_events,
    build_positions_snapshot,
    weather_events,
)
from skyetl.sources.raw import MESSAGE_COLUMNS
from skyetl.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka_records,
    resolve_topic,
)
from tests.support.comparison import collect_rows, collect_unique_rows
from tests.support.feeds import (
    MIDNIGHT_EPOCH_SECONDS,
    aircraft_message,
    instant,
    make_state_vector,
    weather_message,
)
from tests.support.frames import create_df


def messages(spark, *payloads):
    return create_df(
        spark,
        MESSAGE_COLUMNS,
        [(offset, instant(0), payload) for offset, payload in enumerate(payloads)],
    )


def test_state_vector_tolerates_quoted_invalid_and_missing_fields(spark):
    state_vector = [
        "abc",
        "ZZ9 ",
        None,
        f"{MIDNIGHT_EPOCH_SECONDS}.9",
        0,
        "-100.5",
        "n/a",
        12,
        "true",
    ]
    events_df = aircraft_events(messages(spark, aircraft_message(state_vector)))
    assert collect_rows(events_df.select(*LIVE_POSITIONS.names)) == [
        ("abc", instant(0), "ZZ9 ", None, -100.5, None, 12.0, True, None, None, None)
    ]


def test_unquoted_timestamp_is_truncated_to_seconds(spark):
    events_df = aircraft_events(
        messages(
            spark,
            aircraft_message(
                make_state_vector("abc", 0.0125), make_state_vector("def", 1.0)
            ),
        )
    )
    assert collect_unique_rows(events_df, "icao24", "time_position") == {
        ("abc", instant(0)),
        ("def", instant(1)),
    }


def test_fractional_timestamp_is_parsed_despite_duplicate_json_key(spark):
    message = '{"time": 0, ' + aircraft_message(make_state_vector("abc", 0.0125))[1:]
    assert collect_unique_rows(
        aircraft_events(messages(spark, message)), "time_position"
    ) == {(instant(0),)}


def test_timestamp_must_be_plain_decimal_regardless_of_json_reader_formatting(spark):
    seconds_by_token = {
        '"1.7E9"': None,
        "1.7e9": None,
        "1e3": None,
        "true": None,
        "1700000000.0": 1_700_000_000,
        "1704067200.999999999": MIDNIGHT_EPOCH_SECONDS,
        '"1000.5"': 1000,
        "-0.5": 0,
        "1704067200000": 1_704_067_200_000,
        "99999999999999": None,
    }
    single_vector_messages = [
        f'{{"states": [["abc", "", "", {token}]]}}' for token in seconds_by_token
    ]
    multi_vector_message = (
        '{"states": ['
        + "".join(f'["abc", "", "", {token}], ' for token in seconds_by_token)
        + '"n/a", null]}'
    )
    events_df = aircraft_events(
        messages(spark, *single_vector_messages, multi_vector_message)
    ).orderBy("msg_offset", "event_index")
    expected = [
        (seconds, "no_time" if seconds is None else "accepted")
        for seconds in seconds_by_token.values()
    ]
    actual = collect_rows(
        events_df.selectExpr("unix_seconds(time_position)", "outcome")
    )
    assert actual == expected * 2 + [(None, "no_icao24")] * 2


@pytest.mark.parametrize("entry", ["NaN", "Infinity", "12f", "0x1p3", "1e999", "y", ""])
def test_field_parsing_is_stricter_than_cast(spark, entry):
    events_df = aircraft_events(
        messages(
            spark,
            aircraft_message(
                make_state_vector("abc", 0, on_ground=entry, altitude=entry)
            ),
        )
    )
    assert collect_rows(events_df.select("baro_altitude", "on_ground", "outcome")) == [
        (None, None, "accepted")
    ]


def test_weather_timestamp_in_milliseconds_is_accepted_unchanged(spark):
    events_df = weather_events(
        messages(spark, weather_message(0, dt=MIDNIGHT_EPOCH_SECONDS * 1000))
    )
    assert collect_rows(events_df.selectExpr("unix_seconds(dt)", "outcome")) == [
        (MIDNIGHT_EPOCH_SECONDS * 1000, "accepted")
    ]


def test_snapshot_keeps_latest_message_across_partitions_regardless_of_offset(spark):
    original, correction = (
        aircraft_message(make_state_vector("abc", 0, altitude=altitude))
        for altitude in (1, 2)
    )
    rows = [(900, instant(0), original, 1), (5, instant(1), correction, 0)]
    positions_df = build_positions_snapshot(
        create_df(spark, f"{MESSAGE_COLUMNS}, topic_partition int", rows)
    )
    assert collect_unique_rows(positions_df, "baro_altitude") == {(2.0,)}


def test_invalid_vector_does_not_affect_other_vectors_in_message(spark):
    message = aircraft_message(
        None,
        "n/a",
        make_state_vector(None, 0),
        ["abc"],
        ["abc", "", "", "1.7e9"],
        make_state_vector("abc", 0),
    )
    outcomes = ["no_icao24", "no_icao24", "no_icao24", "no_time", "no_time", "accepted"]
    assert collect_unique_rows(
        aircraft_events(messages(spark, message)), "event_index", "outcome"
    ) == set(enumerate(outcomes))


def test_message_without_vectors_yields_one_rejected_event(spark):
    truncated_message = aircraft_message(
        make_state_vector("abc", 0), make_state_vector("def", 0)
    )[:-1]
    outcomes = {
        None: "unreadable",
        "": "unreadable",
        truncated_message: "unreadable",
        "[]": "unreadable",
        '{"error": "busy"}': "no_states",
        '{"states": null}': "no_states",
        '{"states": []}': "no_states",
    }
    assert collect_unique_rows(
        aircraft_events(messages(spark, *outcomes)), "payload", "outcome"
    ) == set(outcomes.items())


def test_snapshot_deduplicates_to_last_vector_of_latest_message(spark):
    first_message = aircraft_message(
        make_state_vector("def", 0),
        make_state_vector("def", 0),
        make_state_vector("abc", 0, altitude=1),
    )
    second_message = aircraft_message(
        make_state_vector("abc", 0, altitude=2), make_state_vector("abc", 0, altitude=3)
    )
    positions_df = build_positions_snapshot(
        messages(spark, first_message, second_message)
    )
    assert collect_unique_rows(positions_df, "icao24", "baro_altitude") == {
        ("abc", 3.0),
        ("def", None),
    }


def test_mistyped_weather_fields_are_null_and_valid_fields_are_preserved(spark):
    message = weather_message(
        0,
        main={"temp": 280, "humidity": 71.0},
        wind="n/a",
        rain={"1h": 0.25},
        snow={"1h": "NaN"},
        weather=[
            {"main": "Rain", "description": 5},
            {"main": "Mist", "description": "mist"},
            "n/a",
        ],
    )
    assert collect_rows(
        weather_events(messages(spark, message)).select(*LIVE_REPORTS.names)
    ) == [
        (
            40.0,
            -100.0,
            instant(0),
            280.0,
            None,
            None,
            10000,
            None,
            None,
            None,
            0.25,
            None,
            "Rain",
            None,
        )
    ]


def test_weather_outcome_reports_first_missing_key_column(spark):
    outcomes = {
        weather_message(0): "accepted",
        weather_message(0)[:-1]: "unreadable",
        weather_message(0, at=("40", None)): "no_lat",
        weather_message(0, at=(40, None), dt=None): "no_lon",
        weather_message(0, dt=float(MIDNIGHT_EPOCH_SECONDS)): "no_time",
    }
    assert collect_unique_rows(
        weather_events(messages(spark, *outcomes)), "payload", "outcome"
    ) == set(outcomes.items())


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@pytest.mark.parametrize(
    ("decode", "whole"),
    [
        (
            aircraft_events,
            aircraft_message(make_state_vector("abc", 0), make_state_vector("def", 0)),
        ),
        (weather_events, weather_message(0)),
    ],
    ids=["aircraft", "weather"],
)
def test_corrupted_message_is_unreadable_iff_not_a_json_object(spark, decode, whole):
    indices = range(len(whole) + 1)
    corrupted_messages = [whole[:index] for index in indices]
    corrupted_messages += [
        whole[:index] + replacement + whole[index + 1 :]
        for index in indices
        for replacement in ("", *'x",:[]{}')
    ]
    corrupted_messages += [
        whole * 2,
        f"{whole},{whole}",
        f'{whole},"more":1',
        whole + "]}",
    ]
    unreadable_df = decode(messages(spark, *corrupted_messages)).filter(
        "outcome = 'unreadable'"
    )
    assert {
        payload for (payload,) in collect_rows(unreadable_df.select("payload"))
    } == {payload for payload in corrupted_messages if not is_json_object(payload)}


def test_kafka_records_decode_like_landed_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = create_df(
        spark,
        schema,
        [
            (
                None,
                aircraft_message(make_state_vector("äbc", 0)).encode(),
                2,
                41,
                instant(1),
            )
        ],
    )
    events_df = aircraft_events(from_kafka_records(kafka_df))
    assert collect_unique_rows(
        events_df, "icao24", "topic_partition", "msg_offset", "received_at"
    ) == {("äbc", 2, 41, instant(1))}


def test_resolve_topic_parses_kafka_uris_and_file_paths():
    assert resolve_topic("kafka://one:9092,two:9092/states", "latest") == KafkaTopic(
        "one:9092,two:9092", "states", "latest"
    )
    assert resolve_topic("/landing/states") == FileTopic("/landing/states")
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        resolve_topic("kafka://one:9092")
