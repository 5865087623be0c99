"""Tests for the event logs and the KPIs computed by replaying them."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from skyetl.cleaning.zone import RawZone
from skyetl.plans.star_schema import dim_airlines, dim_airports
from skyetl.sources.raw import (
    AIRCRAFT_MESSAGES,
    FLIGHT_SAMPLE,
    WEATHER_DAILY,
    WEATHER_MESSAGES,
)
from skyetl.sources.topics import FileTopic
from skyetl.streaming import event_logs, hourly_kappa, kappa, unified_kpi
from skyetl.streaming.runner import TriggerPolicy, await_all_termination
from skyetl.streaming.speed_layer import SpeedLayer
from skyetl.streaming.views import AIRPORT_KPI
from tests.support.comparison import (
    assert_matches,
    assert_same_rows,
    collect_rows,
    run_sql,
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
from tests.support.frames import (
    arrow_table,
    data_files,
    with_seq_no,
    count_parquet_rows,
    write_zone,
)
from tests.support.odd_zone import AIRPORTS, build_edge_case_tables

FLIGHT = {
    "flight_id": "F1",
    "origin_airport": "HUB",
    "dest_airport": "TWN",
    "arrival_delay_min": 20,
}


def test_replay_matches_batch_result_with_out_of_order_corrections(
    spark, zones, tmp_path
):
    zone = RawZone(spark, zones["odd"])
    flight_feed, weather_feed = (
        Feed(tmp_path / dataset.name, columns=dataset.columns)
        for dataset in (FLIGHT_SAMPLE, WEATHER_DAILY)
    )
    for half in reversed(split_in_half(FLIGHT_SAMPLE, zone.folder)):
        flight_feed.deliver(half)
    for half in split_in_half(WEATHER_DAILY, zone.folder):
        weather_feed.deliver(half)
    replay = kappa.KpiReplay(spark, str(tmp_path / "v1"), kappa.ROUTE_WEATHER_KPI)
    await_all_termination(replay.start(flight_feed.topic, weather_feed.topic))
    expected_df = replay.kpi.build(
        replay.kpi.sums(zone.flights, lit(1)), zone.weather
    ).select(*replay.kpi.table.names)
    assert_same_rows(collect_rows(replay.read()), collect_rows(expected_df))


@pytest.mark.parametrize(("table", "step"), [("tallies", "add"), ("table", "apply")])
def test_flight_is_retracted_from_old_month_despite_mid_batch_failure(
    spark, tmp_path, monkeypatch, table, step
):
    feed = Feed(tmp_path / "flights", columns=FLIGHT_SAMPLE.columns)
    replay = kappa.KpiReplay(spark, str(tmp_path / "v1"), kappa.ROUTE_WEATHER_KPI)
    january_flight, february_flight = with_seq_no(
        FLIGHT | {"flight_date": date(2023, month, 9)} for month in (1, 2)
    )
    feed.deliver(arrow_table(FLIGHT_SAMPLE.columns, [january_flight]))
    await_all_termination(replay.start(feed.topic))

    def simulate_crash(*_):
        raise OSError("the job was killed")

    feed.deliver(arrow_table(FLIGHT_SAMPLE.columns, [february_flight]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patch.setattr(getattr(replay, table), step, simulate_crash)
        await_all_termination(replay.start(feed.topic, pace=TriggerPolicy(attempts=1)))
    await_all_termination(replay.start(feed.topic))
    assert collect_rows(replay.read()) == [
        ("HUB", "TWN", date(2023, 2, 1), 1, 1, 20.0, 0, 0)
    ]


def test_previous_versions_are_joined_only_after_first_batch(
    spark, tmp_path, monkeypatch, capsys
):
    feed = Feed(tmp_path / "flights", columns=FLIGHT_SAMPLE.columns)
    for corrections in ([(1, 0), (2, 20)], [(3, 0)]):
        versions = [
            FLIGHT | {"seq_no": seq_no, "arrival_delay_min": delay}
            for seq_no, delay in corrections
        ]
        feed.deliver(arrow_table(FLIGHT_SAMPLE.columns, versions))
    replay = kappa.KpiReplay(spark, str(tmp_path / "v1"), kappa.airport_delay_kpi(15))
    calls = []
    original_add = replay.tallies.add

    def spy_add(delta_df, batch_id):
        delta_df.explain()
        calls.append(("Join" in capsys.readouterr().out, collect_rows(delta_df)))
        return original_add(delta_df, batch_id)

    monkeypatch.setattr(replay.tallies, "add", spy_add)
    await_all_termination(replay.start(feed.topic))
    assert calls == [(False, [("HUB", 1, 1)]), (True, [("HUB", 0, -1)])]
    assert collect_rows(replay.read()) == [("HUB", 1, 0)]


def test_correction_reads_only_its_bucket_and_rewrites_no_files(spark, tmp_path):
    feed = Feed(tmp_path / "flights", columns=FLIGHT_SAMPLE.columns)
    replay = kappa.KpiReplay(
        spark, str(tmp_path / "v1"), kappa.ROUTE_WEATHER_KPI, buckets=11
    )
    january_flights = [
        FLIGHT
        | {
            "flight_id": f"F{n}",
            "dest_airport": f"D{n % 10}",
            "flight_date": date(2023, 1, 1 + n % 28),
        }
        for n in range(1000)
    ]
    *history, correction = with_seq_no(
        [*january_flights, january_flights[0] | {"arrival_delay_min": 0}]
    )
    feed.deliver(arrow_table(FLIGHT_SAMPLE.columns, history))
    await_all_termination(replay.start(feed.topic))

    # Corrupt the other buckets so that any attempt to read them fails.
    (bucket,) = replay.flights.partitions_of(
        replay.flights.read().filter("flight_id = 'F0'")
    )
    for file in data_files(replay.flights.path) - data_files(
        replay.flights.path, str(bucket)
    ):
        file.write_text("not Parquet")
    files_before = set((tmp_path / "v1").rglob("*.parquet"))
    feed.deliver(arrow_table(FLIGHT_SAMPLE.columns, [correction]))
    replay = kappa.KpiReplay(spark, str(tmp_path / "v1"), kappa.ROUTE_WEATHER_KPI)
    await_all_termination(replay.start(feed.topic, pace=TriggerPolicy(attempts=1)))
    files_after = set((tmp_path / "v1").rglob("*.parquet"))
    assert (
        files_before < files_after
        and count_parquet_rows(files_after - files_before) == 3
    )
    assert collect_unique_rows(
        replay.read().filter("dest_airport = 'D0'"), "flights", "delayed_flights"
    ) == {(100, 99)}


def test_multi_file_table_is_replayed_in_bounded_batches(
    spark, zones, tmp_path, monkeypatch
):
    FLIGHT_SAMPLE.read(spark, zones["odd"]).repartition(6).write.parquet(
        FLIGHT_SAMPLE.path(str(tmp_path))
    )
    total_bytes = sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
    monkeypatch.setattr("skyetl.sources.topics.BATCH_BYTES", total_bytes * 2 // 5)
    monkeypatch.setattr("skyetl.sinks.deltas.SETTLE_AFTER_BATCHES", 1)
    replay = kappa.KpiReplay(spark, str(tmp_path / "v1"), kappa.airport_delay_kpi(15))
    attempts = []
    await_all_termination(
        replay.start(
            FileTopic.replaying(FLIGHT_SAMPLE, str(tmp_path)),
            pace=TriggerPolicy(listener=attempts.append),
        )
    )
    expected = run_sql(
        zones["odd"],
        "SELECT origin_airport, flights_v1, delayed_v1 FROM ${kappa_replay}",
    )
    assert len(attempts) == 3
    assert_same_rows(collect_rows(replay.read()), collect_rows(expected))


def test_enrichment_deduplicates_records_across_batches(spark, zones, lake, tmp_path):
    monthly_df = RawZone(spark, zones["odd"]).delay_monthly
    feed = Feed(tmp_path / "in", columns=FLIGHT_SAMPLE.columns)
    first_half, second_half = split_in_half(FLIGHT_SAMPLE, zones["odd"])
    for segment in (first_half, first_half.slice(0, 20), second_half):
        feed.deliver(segment)
    args = (
        spark,
        feed.topic,
        dim_airports(monthly_df),
        dim_airlines(monthly_df),
        lake.folder,
    )
    await_all_termination(event_logs.start_name_enrichment(*args))
    delete_last_commit(f"{lake.folder}/_name_enrichment")
    await_all_termination(event_logs.start_name_enrichment(*args))
    enriched_df = lake.table(event_logs.ENRICHED_FLIGHT_EVENTS).read()
    assert_matches(enriched_df.drop("flight_date"), zones["odd"], "stream_enrich_names")


def test_flight_log_stores_each_event_once_with_json_payload(spark, zones, lake):
    for _ in range(2):
        log_df = event_logs.extend_flight_log(RawZone(spark, zones["odd"]), lake.folder)
    assert_matches(log_df.drop("payload"), zones["odd"], "flight_event_envelopes")
    field_by_event_type = {"flight": "delay_cause", "position": "callsign"}
    events = collect_rows(log_df.select("event_type", "entity_id", "payload"))
    expected_sql = """
        SELECT flight_id, delay_cause FROM ${current_flights} JOIN ${flight_event_envelopes} ON flight_id = entity_id
        UNION ALL SELECT icao24, callsign FROM ${aircraft_stream_ingest}
    """
    assert_same_rows(
        [
            (entity_id, json.loads(payload)[field_by_event_type[event_type]])
            for event_type, entity_id, payload in events
        ],
        collect_rows(run_sql(zones["odd"], expected_sql)),
    )


def test_logs_and_kpis_deduplicate_resent_corrected_and_rescheduled_events(
    spark, lake, tmp_path
):
    rescheduled_flight = FLIGHT
    dropped_flight = FLIGHT | {"flight_id": "F2"}
    january, february = (
        {"scheduled_departure": datetime(2023, month, 9, 12)} for month in (1, 2)
    )
    weather_key = {"airport_code": "HUB", "date": date(2023, 2, 9)}
    positions = [
        make_state_vector("resent", 0),
        make_state_vector("corrected", 0),
        make_state_vector("resent", 0),
        make_state_vector("corrected", 0, at=(0, 0)),
    ]
    reports = [
        weather_message(0),
        weather_message(5, sky="Snow"),
        weather_message(0),
        weather_message(5, sky="Rain"),
    ]
    rows_by_table = {
        "flight_sample": with_seq_no(
            [
                rescheduled_flight | january,
                dropped_flight | january,
                rescheduled_flight | february,
                dropped_flight,
            ]
        ),
        "weather_daily": with_seq_no(
            weather_key | {"conditions": conditions}
            for conditions in ("RAIN", "RAIN", "CLEAR", "SNOW")
        ),
        "aircraft_messages": [
            (offset, instant(9), aircraft_message(position))
            for offset, position in enumerate(positions)
        ],
        "weather_messages": [
            (offset, instant(9), report) for offset, report in enumerate(reports)
        ],
    }
    logs = [lake.table(log) for log in (event_logs.FLIGHTS_ALL, event_logs.WEATHER_ALL)]
    for row_count in (2, 4):
        tables = {"airports": AIRPORTS} | {
            name: rows[:row_count] for name, rows in rows_by_table.items()
        }
        zone = RawZone(spark, write_zone(tables, tmp_path / f"raw{row_count}"))
        daily_kpi_df = unified_kpi.refresh_airport_days(zone, lake.folder)
        topics = [event_logs.log_as_topic(lake.folder, log.spec) for log in logs]
        await_all_termination(hourly_kappa.start_hourly_kpi(*topics, zone, lake.folder))
    event_logs.update_event_logs(zone, lake.folder)

    flights_df, weather_df = (log.read() for log in logs)
    departure_time = datetime.fromisoformat("2023-02-09T18:00Z")
    assert collect_unique_rows(flights_df, "entity_id", "event_time", "airport") == {
        ("F1", departure_time, "HUB"),
        ("resent", instant(0), "HUB"),
        ("corrected", instant(0), None),
    }
    assert collect_unique_rows(weather_df, "conditions") == {
        ("SNOW",),
        ("CLEAR",),
        ("RAIN",),
    }
    assert [count_parquet_rows(data_files(log.path)) for log in logs] == [4 + 4, 3 + 2]
    assert collect_unique_rows(
        daily_kpi_df, "date", "flights", "aircraft", "risk_level"
    ) == {
        (date(2023, 2, 9), 1, 0, "high"),
        (date(2023, 12, 31), 0, 1, "medium"),
    }
    hourly_kpi_df = lake.table(hourly_kappa.HOURLY_KPI.table).read()
    assert collect_unique_rows(
        hourly_kpi_df, "source", "window_start", "movements", "risk_level"
    ) == {
        ("historic", departure_time, 1, "high"),
        ("live", instant(0), 0, "medium"),
    }


def test_lambda_and_kappa_match_after_kappa_processes_all_corrections(
    spark, lake, tmp_path
):
    # The event log trims and uppercases conditions, so only Kappa would detect the risk in an unnormalized value.
    tables = build_edge_case_tables()
    tables["weather_messages"] = [
        row for row in tables["weather_messages"] if " thunderstorm" not in str(row)
    ]
    zone = RawZone(spark, write_zone(tables, tmp_path / "all"))
    message_topics = [
        FileTopic.replaying(dataset, zone.folder)
        for dataset in (AIRCRAFT_MESSAGES, WEATHER_MESSAGES)
    ]
    await_all_termination(
        SpeedLayer(spark, lake.folder, [AIRPORT_KPI], zone).start(*message_topics)
    )
    partial_tables = tables | {
        name: tables[name][:80]
        for name in ("aircraft_messages", "weather_messages", "flight_sample")
    }
    log_topics = [
        event_logs.log_as_topic(lake.folder, log)
        for log in (event_logs.FLIGHTS_ALL, event_logs.WEATHER_ALL)
    ]
    statuses = []
    for raw_dir in (write_zone(partial_tables, tmp_path / "earlier"), zone.folder):
        event_logs.update_event_logs(RawZone(spark, raw_dir), lake.folder)
        await_all_termination(
            hourly_kappa.start_hourly_kpi(*log_topics, zone, lake.folder)
        )
        statuses.append(
            {
                row.status
                for row in hourly_kappa.compare_lambda_and_kappa(lake, lake).collect()
            }
        )
    assert statuses[0] >= {"equal", "differs", "lambda_only"} and statuses[1] == {
        "equal"
    }
    assert_matches(
        lake.table(hourly_kappa.HOURLY_KPI.table).read(),
        zone.folder,
        "kappa_hourly_kpi",
    )
