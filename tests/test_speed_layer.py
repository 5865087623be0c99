"""Test that live views match batch results regardless of how messages are split into micro-batches."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest

from skyetl.cleaning.zone import RawZone
from skyetl.plans.loads import land_records
from skyetl.plans.traffic import flight_legs, merge_track_segments
from skyetl.sinks.stores import ConnectorStore
from skyetl.sources.raw import AIRCRAFT_MESSAGES, AIRPORTS, TIMETABLE, WEATHER_MESSAGES
from skyetl.sources.topics import KEYED_MESSAGE_COLUMNS, FileTopic
from skyetl.streaming import views
from skyetl.streaming.publishing import KpiPublisher, consume_kpis
from skyetl.streaming.runner import TriggerPolicy, await_all_termination
from skyetl.streaming.speed_layer import SpeedLayer
from tests.support.comparison import (
    assert_matches,
    assert_matches_sql,
    collect_unique_rows,
)
from tests.support.feeds import (
    Feed,
    aircraft_message,
    delete_last_commit,
    split_in_half,
    instant,
    make_state_vector,
    weather_message,
)
from tests.support.frames import data_files, create_df, count_parquet_rows

CROSS_CHECKS = {
    "airport_risk_levels": views.AIRPORT_RISKS,
    "stream_flight_weather_join": views.POSITION_WEATHER,
    "flights_at_risk": views.AIRCRAFT_AT_RISK,
    "takeoffs_and_landings": views.MOVEMENTS,
    "live_delay_estimates": views.DELAY_ESTIMATES,
    "live_airport_kpi": views.AIRPORT_KPI,
    "recent_delay": views.RECENT_DELAYS,
    "live_weather_exposure": views.WEATHER_EXPOSURE,
    "airport_traffic_windows": views.TRAFFIC_WINDOWS,
}


def make_publishing_layer(zone, base_dir, enabled_views):
    topic = FileTopic(str(base_dir / "kpis"), columns=KEYED_MESSAGE_COLUMNS)
    listeners = {views.AIRPORT_KPI: KpiPublisher(topic)}
    return SpeedLayer(
        zone.spark, str(base_dir / "lake"), enabled_views, zone, listeners
    )


def read_published_kpis(layer):
    return consume_kpis(layer.listeners[views.AIRPORT_KPI].topic.read(layer.spark))


@pytest.fixture(scope="module")
def layer(spark, zones, tmp_path_factory):
    """Build all views from three out-of-order micro-batches, then replay the small final batch."""
    base_dir = tmp_path_factory.mktemp("speed-layer")
    layer = make_publishing_layer(
        RawZone(spark, zones["odd"]), base_dir, views.LIVE_VIEWS
    )
    topics = []
    for dataset in (AIRCRAFT_MESSAGES, WEATHER_MESSAGES):
        feed = Feed(base_dir / dataset.name)
        messages = pa.concat_tables(split_in_half(dataset, zones["odd"]))
        shuffled_indices = random.Random(1).sample(range(len(messages)), len(messages))
        for batch_indices in (
            shuffled_indices[12::2],
            shuffled_indices[13::2],
            shuffled_indices[:12],
        ):
            feed.deliver(messages.take(batch_indices))
        topics.append(feed.topic)
    await_all_termination(layer.start(*topics))
    delete_last_commit(f"{layer.folder}/_speed_layer")
    await_all_termination(layer.start(*topics))
    return layer


@pytest.mark.parametrize("name", CROSS_CHECKS)
def test_view_matches_batch_result(layer, zones, name):
    assert_matches(layer.read(CROSS_CHECKS[name]), zones["odd"], name)


def test_tracks_match_batch_result(layer, zones):
    assert_matches(
        merge_track_segments(layer.read(views.TRACK_PIECES)),
        zones["odd"],
        "aircraft_track_sessions",
    )


def test_flight_legs_match_batch_result(layer, zones):
    assert_matches(
        flight_legs(*map(layer.read, views.FLIGHT_LEG_VIEWS)),
        zones["odd"],
        "live_flight_legs",
    )


def test_events_are_counted_once(layer, zones):
    expected_sql = """
        SELECT topic, sum(if(outcome = 'accepted', events, 0))::BIGINT AS valid_events,
            sum(if(outcome = 'accepted', 0, events))::BIGINT AS invalid_events
        FROM ${stream_rejects} GROUP BY 1
    """
    assert_matches_sql(layer.event_counts.read(), zones["odd"], expected_sql)


def test_consumer_converges_to_final_kpis(layer, zones):
    consumed_kpis = read_published_kpis(layer).toArrow()
    assert_matches(
        consumed_kpis.drop_columns(["message_key", "value"]),
        zones["odd"],
        "live_airport_kpi",
    )
    assert all(
        json.loads(row["value"])["airport_code"] == row["message_key"]
        for row in consumed_kpis.to_pylist()
    )


def test_correction_retracts_takeoff_without_rewriting_files(spark, zones, tmp_path):
    layer = make_publishing_layer(
        RawZone(spark, zones["odd"]), tmp_path, [views.AIRPORT_KPI]
    )
    feed = Feed(tmp_path / "aircraft")
    table_path = f"{layer.folder}/{views.AIRPORT_KPI.table.name}"
    takeoffs = [
        make_state_vector("abc", start + offset, on_ground=not offset)
        for start in (0, 300)
        for offset in (0, 5)
    ]
    feed.send(aircraft_message(*takeoffs))
    await_all_termination(layer.start(feed.topic))
    assert collect_unique_rows(
        read_published_kpis(layer), "window_start", "movements"
    ) == {(instant(0), 1), (instant(300), 1)}

    files_before = data_files(table_path)
    feed.send(aircraft_message(make_state_vector("abc", 305, on_ground=True)))
    await_all_termination(layer.start(feed.topic))
    for kpis_df in (read_published_kpis(layer), layer.read(views.AIRPORT_KPI)):
        assert collect_unique_rows(kpis_df, "window_start", "movements") == {
            (instant(0), 1)
        }
    assert (
        files_before < data_files(table_path)
        and count_parquet_rows(data_files(table_path) - files_before) == 1
    )


@pytest.mark.parametrize("batches", ["1", "2"])
def test_late_early_and_corrected_events_use_event_time_windows(
    spark, zones, tmp_path, batches
):
    aircraft = Feed(tmp_path / "aircraft")
    weather = Feed(tmp_path / "weather")
    aircraft.send(
        aircraft_message(
            make_state_vector("corrected", 600), make_state_vector("2 h ahead", 720)
        ),
        minutes=600,
    )
    weather.send(
        weather_message(600, sky="Snow"), weather_message(720, sky="Rain"), minutes=600
    )
    aircraft.send(
        aircraft_message(
            make_state_vector("corrected", 600, on_ground=True),
            make_state_vector("10 h late", 0),
        ),
        minutes=601,
    )
    weather.send(
        weather_message(600, sky="Clear"), weather_message(0, sky="Snow"), minutes=601
    )
    topics = [
        feed.topic if batches == "2" else FileTopic(feed.topic.path)
        for feed in (aircraft, weather)
    ]

    enabled_views = [views.WEATHER_EXPOSURE, views.TRAFFIC_WINDOWS]
    layer = SpeedLayer(
        spark, str(tmp_path / "lake"), enabled_views, RawZone(spark, zones["odd"])
    )
    await_all_termination(layer.start(*topics))
    exposure_df, traffic_df = map(layer.read, enabled_views)
    assert collect_unique_rows(exposure_df, "icao24", "risk_level") == {
        ("corrected", "low"),
        ("2 h ahead", "medium"),
        ("10 h late", "high"),
    }
    counts_by_minute = {0: (1, 0), 600: (0, 1), 720: (1, 0)}
    assert collect_unique_rows(traffic_df, "window_start", "airborne", "on_ground") == {
        (instant(minutes - offset), *counts)
        for minutes, counts in counts_by_minute.items()
        for offset in (0, 15, 30, 45)
    }


def test_small_batch_write_volume_is_independent_of_partition_size(
    spark, zones, tmp_path
):
    def make_takeoff_message(icao24: str) -> str:
        return aircraft_message(
            make_state_vector(icao24, 10, on_ground=True), make_state_vector(icao24, 15)
        )

    def measure_rows_written(num_stored_aircraft: int) -> int:
        base_dir = tmp_path / str(num_stored_aircraft)
        aircraft = Feed(base_dir / "aircraft")
        weather = Feed(base_dir / "weather")
        layer = SpeedLayer(
            spark,
            str(base_dir / "lake"),
            views.LIVE_VIEWS,
            RawZone(spark, zones["odd"]),
        )
        aircraft.send(
            *[make_takeoff_message(f"a{i}") for i in range(num_stored_aircraft)]
        )
        weather.send(weather_message(0), weather_message(20))
        await_all_termination(layer.start(aircraft.topic, weather.topic))
        files_before = set(Path(layer.folder).rglob("*.parquet"))

        aircraft.send(
            make_takeoff_message("a0"), make_takeoff_message("late"), minutes=300
        )
        weather.send(weather_message(20), minutes=300)
        await_all_termination(layer.start(aircraft.topic, weather.topic))
        files_after = set(Path(layer.folder).rglob("*.parquet"))
        assert files_before < files_after
        assert collect_unique_rows(layer.read(views.AIRPORT_KPI), "movements") == {
            (num_stored_aircraft + 1,)
        }
        return count_parquet_rows(files_after - files_before)

    assert measure_rows_written(50) == measure_rows_written(500) < 50


def test_view_and_store_backfill_missed_batches(spark, zones, tmp_path):
    feed = Feed(tmp_path / "aircraft")
    store = ConnectorStore(spark, "parquet", {"path": f"{tmp_path}/store/{{table}}"})
    tested_views = [views.MOVEMENTS, views.TRACK_PIECES]
    for icao24, enabled_views, serving_store in (
        ("first", tested_views, store),
        ("missed", tested_views[:1], None),
        ("last", tested_views, store),
    ):
        feed.send(
            aircraft_message(
                make_state_vector(icao24, 0, on_ground=True),
                make_state_vector(icao24, 5),
            )
        )
        layer = SpeedLayer(
            spark,
            str(tmp_path / "lake"),
            enabled_views,
            RawZone(spark, zones["odd"]),
            store=serving_store,
        )
        await_all_termination(layer.start(feed.topic))
    for view in tested_views:
        for df in (layer.read(view), store.table(view.table).read()):
            assert collect_unique_rows(df, "icao24") == {
                ("first",),
                ("missed",),
                ("last",),
            }


def test_running_stream_picks_up_timetable_updates(spark, zones, tmp_path):
    zone = RawZone(spark, str(tmp_path / "raw"))
    land_records(AIRPORTS.read(spark, zones["odd"]), AIRPORTS, zone.folder)
    layer = SpeedLayer(spark, str(tmp_path / "lake"), [views.DELAY_ESTIMATES], zone)
    aircraft = Feed(tmp_path / "aircraft")
    weather = Feed(tmp_path / "weather")
    stream = layer.start(
        aircraft.topic, weather.topic, TriggerPolicy(every_seconds=0.5, attempts=1)
    )
    try:
        for leg_id, scheduled_minute in ((1, 0), (2, 1440)):
            leg = (leg_id, "ZZZ1", "HUB", "TWN", instant(scheduled_minute), None)
            land_records(
                create_df(spark, TIMETABLE.columns, [leg]), TIMETABLE, zone.folder
            )
            aircraft.send(
                aircraft_message(
                    make_state_vector("abc", scheduled_minute, on_ground=True),
                    make_state_vector("abc", scheduled_minute + 5),
                )
            )
            # The first call may return after a poll of the topic that started before the message arrived.
            stream.processAllAvailable()
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_unique_rows(
        layer.read(views.DELAY_ESTIMATES), "leg_id", "delay_seconds"
    ) == {(1, 300), (2, 300)}
