"""Tests for header-based CSV ingestion and CSV exports."""

import gzip
import os
import random
from datetime import datetime

import pytest

from skyetl.cleaning.zone import RawZone
from skyetl.plans import loads
from skyetl.runtime import session_settings
from skyetl.sinks.csv_export import export_csv
from skyetl.sources.csv_files import MissingColumnsError, MissingInputError, read_csv
from skyetl.sources.raw import FLIGHT_SAMPLE
from skyetl.task_files import first_line
from tests.support.comparison import collect_rows, collect_unique_rows
from tests.support.frames import create_df, write_csv

SAMPLE_HEADER = [name for name in FLIGHT_SAMPLE.types if name != "seq_no"]
REPORT = {
    "STATION": "S1",
    "DATE": "2023-01-01T00:00:00",
    "NAME": 'OLD STATION "A", ZZ',
    "HourlyWindSpeed": "3",
    "HourlyWindGustSpeed": "9",
    "Unknown, Extra": "station",
}
STATION_FIELDS = ("station", "name", "hourly_wind_speed", "hourly_wind_gust_speed")


def test_columns_resolve_by_name_and_unparseable_values_become_null(spark, tmp_path):
    record = {
        "flight_id": " F1",
        "flight_date": "soon",
        "scheduled_departure": "2023-03-12 02:30:00",
        "actual_departure": "-",
        "departure_delay_min": "12.0",
        "arrival_delay_min": "n/a",
    }
    path = write_csv(
        tmp_path / "sample.csv", ["extra", *reversed(SAMPLE_HEADER)], [record]
    )
    assert collect_rows(read_csv(spark, path, FLIGHT_SAMPLE).select(*record)) == [
        (" F1", None, datetime(2023, 3, 12, 2, 30), None, 12, None)
    ]


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        loads.read_station_files(spark, str(tmp_path / "nowhere"))
    path = write_csv(tmp_path / "sample.csv", SAMPLE_HEADER[1:], [])
    with pytest.raises(MissingColumnsError, match="lacks flight_id"):
        read_csv(spark, path, FLIGHT_SAMPLE)
    for same_header in (False, True):
        with pytest.raises(MissingInputError, match="LCD_"):
            loads.read_station_files(spark, str(tmp_path), same_header)


def test_records_without_seq_no_are_ordered_by_file_mtime_then_line(
    spark, tmp_path, lake
):
    deliveries = {
        "old.csv": [("F1", "A"), ("F2", "B"), ("F2", "C")],
        "new.csv": [("F1", "D")],
    }
    for day, (file_name, rows) in enumerate(deliveries.items(), start=1):
        flights = [
            {"flight_id": flight_id, "airline": airline} for flight_id, airline in rows
        ]
        os.utime(
            write_csv(tmp_path / "in" / file_name, SAMPLE_HEADER, flights),
            (86_400 * day,) * 2,
        )
    for file_name in ("new.csv", "old.csv"):
        stored_df = loads.load_file(
            spark, loads.SAMPLE_LOAD, str(tmp_path / "in" / file_name), lake
        )
    assert collect_unique_rows(stored_df, "id_vuelo", "aerolinea") == {
        ("F1", "D"),
        ("F2", "C"),
    }

    raw_df = loads.land_records(
        read_csv(spark, str(tmp_path / "in"), FLIGHT_SAMPLE),
        FLIGHT_SAMPLE,
        str(tmp_path / "raw"),
    )
    airline_by_seq_no = dict(collect_rows(raw_df.select("seq_no", "airline")))
    assert [airline_by_seq_no[seq_no] for seq_no in sorted(airline_by_seq_no)] == [
        "A",
        "B",
        "C",
        "D",
    ]


def test_files_with_and_without_seq_no_upsert_in_delivery_order_across_loads(
    spark, tmp_path, lake
):
    deliveries = [(500, "A"), (None, "B"), (999, "C"), (998, "late"), (None, "D")]
    zone = RawZone(spark, str(tmp_path / "raw"))
    for day, ((seq_no, airline), expected) in enumerate(
        zip(deliveries, "ABCCD", strict=True), start=1
    ):
        header = SAMPLE_HEADER + ["seq_no"] * bool(seq_no)
        flight = {"flight_id": "F1", "airline": airline}
        path = write_csv(tmp_path / f"{day}.csv", header, [flight | {"seq_no": seq_no}])
        os.utime(path, (86_400 * day,) * 2)
        assert collect_unique_rows(
            loads.load_file(spark, loads.SAMPLE_LOAD, path, lake), "aerolinea"
        ) == {(expected,)}
        loads.land_records(
            read_csv(spark, path, FLIGHT_SAMPLE),
            FLIGHT_SAMPLE,
            zone.folder,
            delivery=f"day{day}",
        )
        assert collect_unique_rows(zone.flights, "airline") == {(expected,)}


def test_files_with_and_without_seq_no_upsert_in_delivery_order_within_one_load(
    spark, tmp_path, lake
):
    for day, (station, seq_no) in enumerate(
        [("S1", None), ("S1", 7), ("S2", 7), ("S2", None)], start=1
    ):
        report = (
            REPORT
            | {"STATION": station, "HourlyWindSpeed": day}
            | ({"seq_no": seq_no} if seq_no else {})
        )
        os.utime(
            write_csv(tmp_path / "in" / f"LCD_{day}.csv", report, [report]),
            (86_400 * day,) * 2,
        )
    loads.load_stations(spark, str(tmp_path / "in"), lake)
    stored_df = lake.table(loads.STATION_LOAD.table).read()
    assert collect_unique_rows(stored_df, "estacion_m", "velocidad_viento") == {
        ("S1", 2.0),
        ("S2", 4.0),
    }


def test_reads_header_without_scanning_whole_file(tmp_path):
    # The file is deliberately truncated so that a full read would fail.
    compressed = gzip.compress(
        b"\xef\xbb\xbf\r\nSTATION,DATE\r\n"
        + random.Random(1).randbytes(1 << 21).hex().encode()
    )
    (tmp_path / "LCD 1.csv.gz").write_bytes(compressed[:-1000])
    assert first_line(f"file:{tmp_path}/LCD 1.csv.gz") == "STATION,DATE"


def test_station_files_use_own_headers_when_split_across_partitions(spark, tmp_path):
    write_csv(tmp_path / "LCD_S1_2022.csv", REPORT, [REPORT] * 200)
    write_csv(
        tmp_path / "LCD_S2_2023.csv",
        reversed(REPORT),
        [REPORT | {"STATION": "S2"}] * 200,
    )
    partial_header = ["DATE", "HourlyWindSpeed", "STATION"]
    write_csv(
        tmp_path / "late 100%" / "LCD_S3_2023.csv",
        partial_header,
        [REPORT | {"STATION": "S3"}],
    )
    write_csv(tmp_path / "inventory.csv", REPORT, [REPORT])
    (tmp_path / "LCD_blank.csv").write_text("\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        counts_df = (
            loads.read_station_files(spark, str(tmp_path))
            .groupBy(*STATION_FIELDS)
            .count()
        )
        assert set(collect_rows(counts_df)) == {
            ("S1", REPORT["NAME"], "3", "9", 200),
            ("S2", REPORT["NAME"], "3", "9", 200),
            ("S3", None, "3", None, 1),
        }


def test_file_listing_and_header_reads_use_at_most_one_task_per_core(spark, tmp_path):
    for index in range(40):
        write_csv(
            tmp_path / f"S{index}" / "LCD_2023.csv",
            REPORT,
            [REPORT | {"STATION": f"S{index}"}],
        )
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "32")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    original_conf = session.conf.getAll
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        reports_df = loads.read_station_files(session, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_unique_rows(reports_df, "station") == {
        (f"S{index}",) for index in range(40)
    }
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(tmp_path.name)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= sc.defaultParallelism
    )
    assert session.conf.getAll == original_conf


def test_same_header_option_rejects_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "LCD_S1_2022.csv", REPORT, [REPORT])
    write_csv(tmp_path / "LCD_S1_2023.csv", reversed(REPORT), [REPORT])
    with pytest.raises(Exception, match="CSV header does not conform"):
        loads.read_station_files(spark, str(tmp_path), same_header=True).collect()


def test_error_identifies_station_file_missing_key_columns(spark, tmp_path):
    write_csv(tmp_path / "LCD_S1_2022.csv", REPORT, [REPORT])
    write_csv(tmp_path / "LCD_S1_2023.csv", ["STATION", "NAME"], [REPORT])
    with pytest.raises(MissingColumnsError, match="LCD_S1_2023.csv"):
        loads.read_station_files(spark, str(tmp_path))


def test_export_preserves_special_characters_and_overwrites_previous_output(
    spark, tmp_path
):
    rows = [('Hub "Central", Süd', 1), (" padded ", 2), ("back\\slash", 3), (None, 4)]
    export_csv(
        create_df(spark, "name string, id int", [("earlier", 0)]), str(tmp_path / "out")
    )
    exported_df = export_csv(
        create_df(spark, "name string, id int", rows),
        str(tmp_path / "out"),
        single_file=True,
    )
    assert collect_unique_rows(exported_df, "name", "id") == set(rows)
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1
