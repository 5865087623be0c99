"""End-to-end tests for every CLI subcommand, run in the shared test Spark session."""

from datetime import date, datetime

import pytest

from skyetl.cli import build_parser, main
from skyetl.plans.loads import HISTORIC_LOADS
from skyetl.sources.raw import AIRPORTS, CAUSE_RELEASE, STATION_HOURLY, WEATHER_DAILY
from tests.support import odd_zone
from tests.support.comparison import assert_same_rows, collect_rows, collect_unique_rows
from tests.support.feeds import (
    aircraft_message,
    instant,
    make_state_vector,
    weather_message,
)
from tests.support.frames import export_source_csv, with_seq_no, write_zone

DAY = date(2023, 1, 9)
MONTH = {
    "year": 2023,
    "month": 1,
    "airport": "HUB",
    "carrier": "AA",
    "carrier_name": "Air A",
}
ROUTE = {"airline": "AA", "origin_airport": "HUB", "dest_airport": "TWN"}
DELAYS = {"departure_delay_min": 10, "arrival_delay_min": 20}
STATION = {"delivered_on": DAY, "station": "S1", "latitude": "40", "longitude": "-100"}
TAKEOFF = aircraft_message(
    make_state_vector("abc", 25, on_ground=True), make_state_vector("abc", 30)
)

MINIMAL_DATASETS = {
    "airports": odd_zone.AIRPORTS,
    "delay_monthly": with_seq_no([MONTH | {"arr_flights": 8.0}]),
    "cause_release": with_seq_no([MONTH | {"arr_flights": 9.0}]),
    "flight_records": with_seq_no(
        [
            {
                "airline_name": "Air A",
                "origin_city": "Hubton, ZZ",
                "flight_date": str(DAY),
            }
        ]
    ),
    "flight_sample": with_seq_no(
        [
            ROUTE
            | DELAYS
            | {
                "flight_id": "F1",
                "flight_date": DAY,
                "scheduled_departure": datetime(2023, 1, 9, 10),
            }
        ]
    ),
    "station_hourly": with_seq_no(
        [STATION | {"date": "2023-01-09T09:00:00"}, STATION | {"date": "noon"}]
    ),
    "weather_daily": with_seq_no(
        [{"airport_code": "HUB", "date": DAY, "storm_flag": 1}]
    ),
    "aircraft_messages": [(0, instant(30), TAKEOFF)],
    "weather_messages": [(0, instant(30), weather_message(30, sky="Snow"))],
    "timetable": [(1, "ZZZ1", "HUB", "TWN", instant(0), instant(90))],
}

TOPIC_ARGS = "--aircraft {raw}/aircraft_messages.parquet --weather {raw}/weather_messages.parquet"
WEATHER = "--weather {raw}/weather_messages.parquet"
BACKFILL_ARGS = "--start earliest --once"
STORE_CONNECTOR_ARGS = (
    "--store-format parquet --store-option path={out}/store/{{table}}"
)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Write a minimal raw zone covering every dataset, and export the same records as source CSV files."""
    base_dir = tmp_path_factory.mktemp("inputs")
    raw_dir = write_zone(MINIMAL_DATASETS, base_dir / "raw")
    datasets_by_file = {load.file_name: load.dataset for load in HISTORIC_LOADS} | {
        "LCD_S1_2023.csv": STATION_HOURLY
    }
    datasets_by_file |= {
        f"{dataset.name}.csv": dataset
        for dataset in (AIRPORTS, CAUSE_RELEASE, WEATHER_DAILY)
    }
    for file_name, dataset in datasets_by_file.items():
        export_source_csv(dataset, raw_dir, base_dir / "csv" / file_name)
    return {"raw": raw_dir, "csv": base_dir / "csv"}


@pytest.fixture
def run(spark, inputs, tmp_path):
    """Return a CLI runner that expands the {raw}, {csv} and {out} directory placeholders and checks the exit code."""

    def run_command(command, exit_code=0):
        assert (
            main([arg.format(**inputs, out=tmp_path) for arg in command.split()])
            == exit_code
        )

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table, *columns: collect_unique_rows(
        spark.read.parquet(str(tmp_path / table)), *columns
    )


def test_invalid_arguments_exit_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(
            ["report", "airport_kpi", "--raw", "raw", "--conf", "no-value"]
        )
    assert "expected KEY=VALUE" in capsys.readouterr().err


def test_failed_job_logs_error_and_exits_with_code_1(run, stored, caplog, tmp_path):
    run("load-stations --input {out}/nowhere --lake {out}", exit_code=1)
    assert "No folder of station files found at" in caplog.text
    run("ingest --lake {out}", exit_code=1)
    run("show weather_rt --lake {out}/mistyped", exit_code=1)
    assert not (tmp_path / "mistyped").exists()
    run("runs --lake {out} --output {out}/runs")
    assert stored("runs", "run_no", "job", "status") == {
        (1, "station_history_load", "failed"),
        (2, "ingest", "failed"),
    }


def test_land(spark, run, inputs, tmp_path):
    run("land airports --input {csv}/airports.csv --raw {out}")
    run("land station_hourly --input {csv} --raw {out}")
    for dataset in (AIRPORTS, STATION_HOURLY):
        assert_same_rows(
            collect_rows(dataset.read(spark, str(tmp_path))),
            collect_rows(dataset.read(spark, inputs["raw"])),
        )


def test_load_and_report_landed_delivery(run, stored):
    run("land airports --input {csv}/airports.csv --raw {out}/raw")
    run(
        "land delay_monthly --input {csv}/delays_history_agg.csv --raw {out}/raw --delivery january"
    )
    run("load-delivery --raw {out}/raw --lake {out}/lake --delivery january")
    run("report-months --raw {out}/raw --lake {out}/lake --output {out}/months")
    run(
        "report agg_monthly_trends --raw {out}/elsewhere --lake {out}/lake --output {out}/trends"
    )
    assert stored("months", "arrivals") == stored("trends", "total_flights") == {(8,)}


def test_loads_write_tables_and_run_metrics(run, stored):
    run("load-history --input {csv} --lake {out}")
    run("load-stations --input {csv} --lake {out} --same-header")
    run("merge-stations --input {csv} --lake {out} --output {out}/changes")
    run("load-flights --input {csv}/flights_delay.csv --lake {out}")
    tables = (
        "hist_retraso_vuelos",
        "hist_retraso_mes",
        "hist_retraso_vuelos_muestra",
        "hist_estaciones_m",
    )
    expected_runs = {("historic_load", None, 3), ("station_history_load", None, 1)}
    expected_runs |= {("merge-stations", None, None), ("load-flights", None, None)}
    run_metrics = stored("analytics_run_metrics", "job", "keys_written", "rows_stored")
    assert run_metrics == expected_runs | {(table, 1, None) for table in tables}
    assert stored("changes", "estacion_m", "unchanged") == {("S1", 1)}
    assert stored("curated_flights", "fecha_vuelo") == {(DAY,)}


def test_merge_release(run, stored):
    run("merge-release --input {csv}/cause_release.csv --lake {out} --release-no 1")
    run(
        "merge-release --input {csv}/delays_history_agg.csv --lake {out} --release-no 0"
    )
    assert stored("analytics_airport_months", "total_flights") == {(9.0,)}


def test_curation(run, stored):
    run("curate-weather --input {csv}/weather_daily.csv --lake {out} --delivery first")
    run(
        "curate-flights --input {csv}/delays_history_sample.csv --raw {raw} --lake {out} --delivery first"
    )
    assert stored("curated_weather_daily", "risk_level") == {("low",)}
    assert stored("curated_flight_sample", "dest_name") == {("Hubton Town",)}
    run("quarantine --raw {raw} --lake {out} --delivery first")
    assert stored("quarantine_station_hourly_keys", "date", "reason") == {
        ("noon", "bad_date")
    }


def test_exports_and_reports(run, stored, tmp_path, capsys):
    run("export-kpis --input {csv}/delays_history_agg.csv --output {out}/kpis")
    run("report carrier_kpi --raw {raw} --output {out}/report --format csv")
    (export_file,), (report_file,) = (
        (tmp_path / subdir).glob("*.csv") for subdir in ("kpis/carrier_kpi", "report")
    )
    assert "AA,Air A,8" in export_file.read_text() == report_file.read_text()
    run("report dim_airlines --raw {raw}")
    assert "Air A" in capsys.readouterr().out
    run("build-schema --raw {raw} --output {out}/star " + STORE_CONNECTOR_ARGS)
    for subdir in ("star", "store"):
        assert stored(f"{subdir}/fact_flight_samples", "delay_severity") == {("MINOR",)}
    run("catalog --raw {raw} --output {out}/catalog")
    assert ("weather_rt", "dt", "timestamp") in stored(
        "catalog", "dataset", "column_name", "data_type"
    )


def test_training_and_scoring(run, stored):
    run("training-sets --raw {raw} --output {out}/sets --cut-off 2023-01-09")
    assert stored("sets", "split") == {("test",)}
    run("train --raw {raw} --output {out}/models")
    assert ("train_mean", 20.0) in stored(
        "models/regression/metrics", "metric", "value"
    )
    run("train-hourly --raw {raw} --output {out}/hourly")
    run(
        f"score --model {{out}}/hourly {WEATHER} --raw {{raw}} --lake {{out}} {BACKFILL_ARGS}"
    )
    assert stored("analytics_live_delay_scores", "airport_code") == {("HUB",)}


def test_reports_read_archived_topics(run, stored):
    for _ in range(2):
        run(f"archive {TOPIC_ARGS} --raw {{out}} --once")
    assert stored("aircraft_messages.parquet", "value") == {(TAKEOFF,)}
    run("report place_current_weather --raw {out} --output {out}/current")
    assert stored("current", "weather_main") == {("Snow",)}


def test_ingest_show_and_compact(run, stored, capsys):
    run(f"ingest {TOPIC_ARGS} --lake {{out}} {BACKFILL_ARGS}")
    run(f"current-weather {WEATHER} --lake {{out}} {BACKFILL_ARGS}")
    assert (
        stored("weather_rt", "weather_main")
        == stored("analytics_current_weather", "weather_main")
        == {("Snow",)}
    )
    run("compact flights_rt --lake {out}")
    run("show flights_rt --lake {out} --rows 1 --where icao24='abc'")
    stdout = capsys.readouterr().out
    assert (
        "flights_rt: 2 rows" in stdout
        and "|false " in stdout
        and "|true " not in stdout
    )


def test_speed_layer_and_batch_view_merge(run, stored):
    view_args = (
        "--views analytics_departures_speed --publish {out}/kpi_rt "
        + STORE_CONNECTOR_ARGS
    )
    run(
        f"speed-layer {TOPIC_ARGS} --raw {{raw}} --lake {{out}} {view_args} {BACKFILL_ARGS}"
    )
    assert stored("analytics_live_airport_kpi", "delayed_flights", "risk_level") == {
        (1, "high")
    }
    assert (
        stored("kpi_rt", "key")
        == stored("store/analytics_departures_speed", "airport_code")
        == {("HUB",)}
    )
    run(
        "merge-views --raw {raw} --lake {out} --output {out}/served --cut-off 2024-01-01"
    )
    assert stored("served", "batch_flights", "speed_flights", "avg_delay_min") == {
        (1, 1, 20.0)
    }


def test_windows_and_monitors(run, stored):
    view_args = (
        "--views analytics_weather_exposure analytics_traffic_windows --window 30"
    )
    run(
        f"speed-layer {TOPIC_ARGS} --raw {{raw}} --lake {{out}} {view_args} {BACKFILL_ARGS}"
    )
    assert stored("analytics_weather_exposure", "window_start", "risk_level") == {
        (instant(30), "high")
    }
    assert stored("analytics_traffic_windows", "airborne", "on_ground") == {
        (0, 1),
        (1, 0),
    }
    run(f"monitor {TOPIC_ARGS} --lake {{out}} {BACKFILL_ARGS}")
    assert stored("analytics_throughput", "topic", "events") == {
        ("aircraft", 2),
        ("weather", 1),
    }
    run("summarise latency --lake {out} --output {out}/latency")
    assert stored("latency", "topic", "over_goal") == {("aircraft", 1), ("weather", 0)}


def test_logs_and_replays(run, stored):
    run("enrich --raw {raw} --lake {out} --once")
    assert stored("curated_flight_events", "airline_name") == {("Air A",)}
    run("replay routes --raw {raw} --output {out}/v1 --once")
    assert stored("v1/analytics_route_weather_months", "storm_delayed") == {(1,)}
    run("replay airports --raw {raw} --output {out}/v2 --delayed-from 30 --once")
    assert stored("v2/analytics_airport_delays", "flights", "delayed_flights") == {
        (1, 0)
    }
    run("unify --raw {raw} --lake {out}")
    assert stored("analytics_airport_days", "flights", "positions") == {(1, 0), (0, 2)}
    run("replay-hours --raw {raw} --lake {out} --once")
    run("summarise paths --lake {out} --output {out}/paths")
    assert stored("paths", "status", "kappa_delayed_flights", "kappa_risk_level") == {
        ("kappa_only", 1, "high")
    }
