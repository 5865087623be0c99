"""Tests for idempotent landing and loading of deliveries, and for reports that read the lake tables."""

from datetime import date, datetime
from pathlib import Path

import pytest

from skyetl.cleaning.messages import (
    LIVE_POSITIONS,
    LIVE_REPORTS,
    aircraft_events,
    weather_events,
)
from skyetl.cleaning.zone import RawZone
from skyetl.plans import loads, queries
from skyetl.plans.monthly_report import monthly_report
from skyetl.reports import REPORTS
from skyetl.sinks.stores import Lake
from skyetl.sources.csv_files import MissingInputError
from skyetl.sources.raw import AIRPORTS, DELAY_MONTHLY, FLIGHT_SAMPLE, STATION_HOURLY
from tests.support import odd_zone
from tests.support.comparison import assert_matches, collect_rows, collect_unique_rows
from tests.support.frames import records, write_zone

STATION = {"station": "S1", "latitude": "40", "longitude": "-100"}
LAKE_BACKED_REPORTS = """
    airport_dashboard agg_airport_performance airport_daily_weather_build bad_weather_episodes
    departure_weather_asof kpi_levels station_latest_observation
""".split()


@pytest.fixture(scope="module")
def register(tmp_path_factory):
    """Write a raw zone containing only the airports table."""
    return write_zone(
        {"airports": odd_zone.AIRPORTS}, tmp_path_factory.mktemp("register")
    )


@pytest.fixture(scope="module")
def loadable(tmp_path_factory):
    """Write the edge-case tables, excluding monthly rows with an invalid year, which the load rejects."""
    tables = odd_zone.build_edge_case_tables()
    tables["delay_monthly"] = [
        row for row in tables["delay_monthly"] if row["year"] in range(1000, 10_000)
    ]
    return write_zone(tables, tmp_path_factory.mktemp("loadable"))


@pytest.fixture(scope="module")
def loaded(spark, loadable, register, tmp_path_factory):
    """Load the edge-case tables into a lake and return an airports-only raw zone backed by it."""
    raw_zone = RawZone(spark, loadable)
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    for load in (loads.MONTHLY_LOAD, loads.SAMPLE_LOAD, loads.STATION_LOAD):
        load.upsert(load.dataset.read(spark, raw_zone.folder), lake)
    lake.table(LIVE_POSITIONS).upsert(aircraft_events(raw_zone.aircraft_messages))
    lake.table(LIVE_REPORTS).upsert(weather_events(raw_zone.weather_messages))
    return RawZone(spark, register, lake.folder)


@pytest.mark.parametrize("name", LAKE_BACKED_REPORTS)
def test_report_returns_same_rows_from_lake_and_raw_zone(spark, loadable, loaded, name):
    assert assert_matches(REPORTS[name](spark, loaded), loadable, name)


def test_departure_weather_asof_prunes_station_month_partitions(spark, register, lake):
    timestamps = [
        "2022-06-01T12:00:00",
        "2023-01-31T23:00:00",
        "2023-02-10T12:00:00",
        "2023-03-01T00:00:00",
    ]
    loads.STATION_LOAD.upsert(
        records(
            spark,
            STATION_HOURLY,
            *[STATION | {"date": timestamp} for timestamp in timestamps],
        ),
        lake,
    )
    flight = {
        "flight_id": "F1",
        "origin_airport": "HUB",
        "scheduled_departure": datetime(2023, 2, 1, 1),
    }
    loads.SAMPLE_LOAD.upsert(records(spark, FLIGHT_SAMPLE, flight), lake)
    report_df = queries.departure_weather_asof(
        spark, RawZone(spark, register, lake.folder)
    )
    scanned_partitions = {
        Path(file).parent.name
        for file in report_df.inputFiles()
        if loads.STATION_LOAD.table.name in file
    }
    assert scanned_partitions == {"part_month=202301", "part_month=202302"}
    assert collect_unique_rows(report_df, "observed_at") == {
        (datetime(2023, 1, 31, 23),)
    }


def test_delivery_is_appended_and_loaded_idempotently(spark, register, lake, tmp_path):
    raw_dir = str(tmp_path / "raw")
    monthly_row = {"year": 2023, "month": 1, "airport": "HUB", "carrier": "AA"}
    snow_observation = STATION | {
        "seq_no": 9,
        "date": "2023-01-09T09:50:00",
        "hourly_present_weather_type": "SN",
    }
    deliveries = {
        "first": {
            DELAY_MONTHLY: [monthly_row | {"seq_no": 5, "arr_flights": 8.0}],
            STATION_HOURLY: [
                STATION | {"date": f"2023-01-{day}T09:00:00"} for day in ("09", "10")
            ],
        },
        "second": {
            DELAY_MONTHLY: [
                monthly_row | {"seq_no": 4, "arr_flights": 1.0},
                monthly_row | {"carrier": "BB", "arr_flights": 2.0},
            ],
            STATION_HOURLY: [snow_observation],
        },
    }

    def land_and_load(label: str) -> set[Path]:
        for dataset, rows in deliveries[label].items():
            loads.land_records(records(spark, dataset, *rows), dataset, raw_dir, label)
        load_reports = loads.load_delivery(spark, raw_dir, label, lake)
        assert [report.rows_read for report in load_reports.values()] == [
            len(rows) for rows in deliveries[label].values()
        ]
        return set(tmp_path.rglob("part-*.parquet"))

    files_after_first = land_and_load("first")
    files_after_second = land_and_load("second")
    assert (
        {file for file in files_after_first if file.is_relative_to(raw_dir)}
        < files_after_second
        == land_and_load("second")
    )
    assert collect_rows(monthly_report(lake, AIRPORTS.read(spark, register))) == [
        ("HUB", date(2023, 1, 1), 10, None, None, 0, None, "S1", 2, 1)
    ]
    with pytest.raises(MissingInputError, match="third"):
        loads.load_delivery(spark, raw_dir, "third", lake)
