"""Tests for curation, quarantine tables, the data catalog and run metrics."""

from datetime import date

import pyarrow.parquet as pq

from skyetl.cleaning.zone import RawZone
from skyetl.quality import catalog, curation, queries
from skyetl.quality.glossary import GLOSSARY
from skyetl.sources.raw import FLIGHT_SAMPLE, RAW_DATASETS, WEATHER_DAILY
from tests.support.comparison import run_sql, collect_unique_rows
from tests.support.frames import with_seq_no, records, write_csv


def test_daily_weather_is_stored_raw_and_split_into_curated_and_quarantined(
    spark, lake, tmp_path
):
    base_row = {"airport_code": "HUB", "date": "2023-01-01"}
    input_rows = [
        base_row | {"conditions": " rain "},
        base_row | {"temperature_c": 999.9},
        base_row | {"storm_flag": 1, "conditions": "CLEAR", "precip_mm": 0},
        base_row | {"date": "yesterday"},
        base_row | {"airport_code": "TWN", "storm_flag": 1, "wind_speed_kt": 30},
    ]
    path = write_csv(
        tmp_path / "weather.csv", WEATHER_DAILY.types, with_seq_no(input_rows)
    )
    for _ in range(2):
        curated = curation.curate_daily_weather(path, lake, "january")
    assert (curated.accepted, curated.rejected) == (2, 3)
    assert collect_unique_rows(
        curated.table, "airport_code", "conditions", "risk_level"
    ) == {
        ("HUB", "RAIN", "medium"),
        ("TWN", None, "high"),
    }
    quarantined_df = spark.read.parquet(f"{lake.folder}/quarantine_weather_daily")
    assert collect_unique_rows(quarantined_df, "seq_no", "reason") == {
        (2, "range"),
        (3, "consistency"),
        (4, "required"),
    }
    assert spark.read.parquet(f"{lake.folder}/raw_weather_daily").count() == len(
        input_rows
    )


def test_invalid_correction_leaves_curated_flight_unchanged(spark, zones, lake):
    base_row = {
        "flight_id": "F1",
        "airline": "AA",
        "origin_airport": "TWN",
        "dest_airport": "XXX",
    }
    for seq_no, delay in enumerate((20, 2999)):
        flight = base_row | {
            "seq_no": seq_no,
            "flight_date": date(2023, 1, 1),
            "arrival_delay_min": delay,
        }
        sample_df = records(spark, FLIGHT_SAMPLE, flight)
        airports_df = RawZone(spark, zones["odd"]).airports
        curated = curation.curate_flight_sample(
            sample_df, airports_df, lake, f"delivery-{seq_no}"
        )
    assert (curated.accepted, curated.rejected) == (0, 1)
    assert collect_unique_rows(
        curated.table, "origin_name", "dest_name", "arrival_delay_min"
    ) == {("Hubton Town", None, 20)}


def test_catalog_counts_nulls_and_lists_every_layer(spark, zones):
    entries = catalog.build_catalog(spark, zones["odd"]).collect()
    expected = set()
    for dataset in RAW_DATASETS:
        table = pq.read_table(dataset.path(zones["odd"]))
        for ordinal, (name, data_type) in enumerate(dataset.types.items(), start=1):
            expected.add(
                (
                    f"raw_{dataset.name}",
                    name,
                    ordinal,
                    data_type,
                    len(table),
                    table[name].null_count,
                )
            )
    assert {entry[:6] for entry in entries if entry.layer == "raw"} == expected
    assert all(
        entry.description and entry.source and entry.update_frequency
        for entry in entries
    )
    layers = {entry.dataset: entry.layer for entry in entries}
    assert layers.items() >= {
        ("flights_rt", "curated"),
        ("dim_airports", "analytics"),
        ("kpi_rt", "analytics"),
    }


def test_glossary_covers_every_raw_column():
    assert {
        name for dataset in RAW_DATASETS for name in dataset.types
    } <= GLOSSARY.keys()


def test_run_metrics_match_output_tables(spark, zones):
    runs = {
        run.job: run
        for run in queries.platform_run_metrics(spark, zones["odd"]).collect()
    }
    reference_queries = {
        "hist_retraso_vuelos": "flight_history_upsert",
        "hist_estaciones_m": "station_observations",
        "flights_rt": "aircraft_stream_ingest",
        "weather_rt": "weather_stream_ingest",
    }
    expected = {
        table: len(run_sql(zones["odd"], f"FROM ${{{name}}}"))
        for table, name in reference_queries.items()
    }
    assert {table: run.keys_written for table, run in runs.items()} == expected
    assert all(
        run.duration_seconds > 0 and run.rows_per_second > 0 for run in runs.values()
    )
    assert (runs["flights_rt"].messages, runs["flights_rt"].lag_messages) == (160, 0)
