"""Tests for the output and idempotency of the batch jobs that maintain tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyetl.cleaning.flights import FLIGHT_HISTORY
from skyetl.cleaning.monthly import MONTHLY_HISTORY
from skyetl.cleaning.stations import STATION_HISTORY
from skyetl.cleaning.zone import RawZone
from skyetl.plans import dashboard, loads, releases, star_schema
from skyetl.sources.csv_files import CSV_DIALECT, MissingInputError
from skyetl.sources.raw import (
    CAUSE_RELEASE,
    DELAY_MONTHLY,
    FLIGHT_RECORDS,
    STATION_HOURLY,
)
from tests.support.comparison import (
    assert_matches,
    assert_matches_sql,
    collect_rows,
    collect_unique_rows,
)
from tests.support.frames import data_files, export_source_csv, records

HUB_IN_2023 = {"year": 2023, "airport": "HUB", "carrier": "AA"}


def test_historic_load_reconciles_row_counts_and_is_idempotent(
    spark, zones, lake, tmp_path
):
    for load in loads.HISTORIC_LOADS:
        export_source_csv(load.dataset, zones["odd"], tmp_path / "in" / load.file_name)
    first_run, second_run = (
        collect_rows(loads.load_history(spark, str(tmp_path / "in"), lake))
        for _ in range(2)
    )
    assert first_run == second_run
    for load, (table, read, rejected, replaced, stored) in zip(
        loads.HISTORIC_LOADS, first_run, strict=True
    ):
        assert (table, read) == (
            load.table.name,
            load.dataset.read(spark, zones["odd"]).count(),
        )
        assert (
            read == rejected + replaced + stored and min(rejected, replaced, stored) > 0
        )
    expected_sql = "SELECT * EXCLUDE (rows_merged) FROM ${flight_history_upsert}"
    assert_matches_sql(lake.table(FLIGHT_HISTORY).read(), zones["odd"], expected_sql)


def test_historic_load_writes_nothing_if_file_is_missing(spark, zones, lake, tmp_path):
    export_source_csv(
        FLIGHT_RECORDS, zones["odd"], tmp_path / "in" / loads.FLIGHT_LOAD.file_name
    )
    with pytest.raises(MissingInputError, match=loads.MONTHLY_LOAD.file_name):
        loads.load_history(spark, str(tmp_path / "in"), lake)
    assert not lake.table(FLIGHT_HISTORY).exists()


def test_flight_load_keeps_all_flights_with_valid_dates(spark, zones, lake, tmp_path):
    path = export_source_csv(FLIGHT_RECORDS, zones["odd"], tmp_path / "flights.csv")
    stored_df = loads.load_all_flights(spark, path, lake.folder)
    assert_matches_sql(
        stored_df, zones["odd"], "SELECT * EXCLUDE (seq_no) FROM ${dated_flights}"
    )


def test_monthly_load_truncates_counts_and_converts_ratio_to_percentage(spark, lake):
    record = HUB_IN_2023 | {
        "month": 2,
        "arr_flights": 8.9,
        "arr_diverted": -1.5,
        "pct_arr_del15": 0.25,
    }
    loads.MONTHLY_LOAD.upsert(
        records(spark, DELAY_MONTHLY, record, record | {"month": 13}), lake
    )
    columns = (
        "fecha",
        "vuelos_llegados",
        "vuelos_desviados",
        "vuelos_cancelados",
        "pct_vuelos_retraso_15min",
    )
    assert collect_unique_rows(lake.table(MONTHLY_HISTORY).read(), *columns) == {
        (date(2023, 2, 1), 8, -1, None, 25.0)
    }


def test_station_delivery_merge_is_idempotent(spark, zones, lake, tmp_path):
    export_source_csv(STATION_HOURLY, zones["odd"], tmp_path / "in" / "LCD_all.csv")
    ((*_, row_count),) = collect_rows(
        loads.load_stations(spark, str(tmp_path / "in"), lake)
    )
    changes_df = loads.merge_station_delivery(
        RawZone(spark, zones["odd"]).station_hourly, lake
    )
    assert collect_rows(changes_df.agg(*map(F.sum, changes_df.columns[1:]))) == [
        (row_count, 0, 0, row_count, row_count)
    ]
    expected_sql = (
        f"SELECT {', '.join(STATION_HISTORY.names)} FROM ${{station_observations}}"
    )
    assert_matches_sql(lake.table(STATION_HISTORY).read(), zones["odd"], expected_sql)


def test_csv_exports_match_kpi_tables(spark, zones, tmp_path):
    path = export_source_csv(DELAY_MONTHLY, zones["odd"], tmp_path / "monthly.csv")
    summary_df = dashboard.export_kpis(spark, path, str(tmp_path / "out"))
    assert collect_unique_rows(summary_df, "export_name", "data_files") == {
        (name, 1) for name in dashboard.EXPORTS
    }
    for name, build_kpi in dashboard.EXPORTS.items():
        schema = build_kpi(DELAY_MONTHLY.read(spark, zones["odd"])).schema
        assert_matches(
            spark.read.options(**CSV_DIALECT).csv(str(tmp_path / "out" / name), schema),
            zones["odd"],
            name,
        )


def test_release_overwrites_existing_rows_regardless_of_seq_no(spark, lake):
    history_rows = [
        HUB_IN_2023 | {"month": month, "seq_no": 900 + month, "pct_arr_del15": 0.9}
        for month in (1, 2)
    ]
    release_df = records(
        spark,
        CAUSE_RELEASE,
        HUB_IN_2023 | {"month": 2, "arr_flights": 0.0, "arr_del15": 1.0},
        HUB_IN_2023 | {"month": 3, "arr_flights": 8.0, "arr_del15": 2.0},
    )
    releases.store_history(records(spark, DELAY_MONTHLY, *history_rows), lake)
    merged_df = releases.merge_release(release_df, 1, lake)
    assert collect_unique_rows(merged_df, "month", "status") == {
        (1, "kept"),
        (2, "restated"),
        (3, "new"),
    }
    rerun_df = releases.merge_release(release_df, 1, lake)
    assert collect_unique_rows(rerun_df, "month", "status") == {
        (1, "kept"),
        (2, "restated"),
        (3, "new"),
    }
    assert collect_unique_rows(rerun_df, "month", "pct_arr_del15") == {
        (1, 0.9),
        (2, None),
        (3, 0.25),
    }


def test_refresh_rewrites_only_affected_month_partitions(spark, lake):
    history_df = records(
        spark,
        DELAY_MONTHLY,
        *[HUB_IN_2023 | {"month": month, "arr_flights": 1.0} for month in (1, 2)],
    )
    release_df = records(
        spark,
        CAUSE_RELEASE,
        HUB_IN_2023 | {"month": 2, "carrier": "BB", "arr_flights": 5.0},
    )
    totals_path = f"{lake.folder}/{releases.AIRPORT_MONTHS.name}"
    releases.refresh_airport_months(releases.store_history(history_df, lake), lake)
    january_files = data_files(totals_path, "202301")
    for _ in range(2):
        totals_df = releases.refresh_airport_months(
            releases.apply_release(release_df, 1, lake), lake
        )
        assert collect_unique_rows(
            totals_df, "month", "total_flights", "refreshed"
        ) == {(1, 1.0, False), (2, 6.0, True)}
    assert january_files and data_files(totals_path, "202301") == january_files


def test_star_schema_check_reports_duplicate_and_missing_dimension_keys(spark, zones):
    zone = RawZone(spark, zones["odd"])
    tables = star_schema.build_star_tables(
        zone.delay_monthly, zone.facts, zone.flight_sample
    )
    tables["dim_airports"] = tables["dim_airports"].filter("airport_code != 'HUB'")
    tables["dim_airlines"] = tables["dim_airlines"].union(tables["dim_airlines"])
    with pytest.raises(
        star_schema.StarSchemaIntegrityError,
        match="dim_airlines has repeated.*dim_airports lacks 1 codes",
    ):
        star_schema.verify_star_schema(tables)
