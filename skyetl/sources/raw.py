"""The raw zone: a folder with one Parquet table, ``<name>.parquet``, per input dataset.

File-based records carry ``seq_no``, their arrival order. A higher number is a later write, and rows
with the same number are duplicates. Messages use ``msg_offset`` the same way, plus ``topic_partition``
if their topic is partitioned. A table may store each delivery in a separate subfolder.
``timestamp_ntz`` values are local wall-clock times; ``timestamp`` values are instants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyetl.schema import parse_column_types


@dataclass(frozen=True)
class RawDataset:
    """An input dataset with its schema and catalog metadata."""

    name: str
    description: str
    source: str
    update_frequency: str
    columns: str
    optional_columns: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column names to data types."""
        return parse_column_types(self.columns)

    def path(self, raw_folder: str, delivery: str | None = None) -> str:
        """Return the raw zone path of the dataset or of a single delivery."""
        return f"{raw_folder.rstrip('/')}/{self.name}.parquet" + (
            f"/delivery={delivery}" if delivery else ""
        )

    def read(
        self, spark: SparkSession, raw_folder: str, delivery: str | None = None
    ) -> DataFrame:
        """Read the full dataset or a single delivery. The explicit schema avoids a schema inference job."""
        reader = spark.read.schema(", ".join([self.columns, *self.optional_columns]))
        return reader.parquet(self.path(raw_folder, delivery), recursiveFileLookup=True)


MESSAGE_COLUMNS = "msg_offset bigint, received_at timestamp, value string"
TOPIC_PARTITION = "topic_partition int"

STATION_HOURLY = RawDataset(
    name="station_hourly",
    description="Weather station reports, mostly hourly, as text",
    source="CSV files, one per station and year",
    update_frequency="monthly",
    columns="""
        seq_no bigint, delivered_on date, station string, date string, name string,
        latitude string, longitude string, elevation string, hourly_altimeter_setting string,
        hourly_dew_point_temperature string, hourly_dry_bulb_temperature string,
        hourly_precipitation string, hourly_present_weather_type string,
        hourly_pressure_change string, hourly_pressure_tendency string,
        hourly_relative_humidity string, hourly_sky_conditions string,
        hourly_sea_level_pressure string, hourly_visibility string,
        hourly_wet_bulb_temperature string, hourly_wind_direction string,
        hourly_wind_gust_speed string, hourly_wind_speed string, report_type string, remarks string
    """,
)

FLIGHT_RECORDS = RawDataset(
    name="flight_records",
    description="One record per flight with clock times and delay minutes by cause, as text",
    source="flight-level CSV file",
    update_frequency="monthly",
    columns="""
        seq_no bigint, airline_name string, origin_city string, destination_city string,
        diverted_flag string, cancelled_flag string, cancellation_code string, flight_date string,
        scheduled_departure_time string, actual_departure_time string,
        scheduled_arrival_time string, actual_arrival_time string,
        departure_delay_minutes string, arrival_delay_minutes string,
        scheduled_elapsed_time_minutes string, actual_elapsed_time_minutes string,
        weather_delay_hh_mm string, nas_delay_hh_mm string, carrier_delay_hh_mm string,
        late_aircraft_delay_hh_mm string, security_delay_hh_mm string
    """,
)

FLIGHT_SAMPLE = RawDataset(
    name="flight_sample",
    description="Flights with an id and airport codes, and their corrections",
    source="flight sample CSV file",
    update_frequency="monthly",
    columns="""
        seq_no bigint, flight_id string, airline string, origin_airport string, dest_airport string,
        flight_date date, scheduled_departure timestamp_ntz, actual_departure timestamp_ntz,
        scheduled_arrival timestamp_ntz, actual_arrival timestamp_ntz,
        departure_delay_min int, arrival_delay_min int, delay_cause string
    """,
)

CAUSE_RELEASE = RawDataset(
    name="cause_release",
    description="The newest release of arrivals and delay causes per month, airport and carrier",
    source="delay cause CSV release",
    update_frequency="monthly",
    columns="""
        seq_no bigint, year int, month int, airport string, airport_name string,
        carrier string, carrier_name string, arr_flights double, arr_del15 double,
        arr_cancelled double, arr_diverted double, arr_delay double, carrier_delay double,
        weather_delay double, nas_delay double, security_delay double, late_aircraft_delay double
    """,
)

DELAY_MONTHLY = RawDataset(
    name="delay_monthly",
    description="The history of arrivals and delay causes per month, airport and carrier",
    source="monthly aggregate CSV file",
    update_frequency="monthly",
    columns=f"{CAUSE_RELEASE.columns}, avg_arr_delay_min double, pct_arr_del15 double",
)

WEATHER_DAILY = RawDataset(
    name="weather_daily",
    description="Weather per airport and local day",
    source="daily weather CSV file",
    update_frequency="daily",
    columns="""
        seq_no bigint, airport_code string, date date, temperature_c double, wind_speed_kt double,
        wind_direction_deg int, visibility_km double, precip_mm double, storm_flag int,
        conditions string
    """,
)

AIRCRAFT_MESSAGES = RawDataset(
    name="aircraft_messages",
    description="JSON messages of aircraft state vectors",
    source="aircraft topic",
    update_frequency="continuous",
    columns=MESSAGE_COLUMNS,
    optional_columns=(TOPIC_PARTITION,),
)

WEATHER_MESSAGES = RawDataset(
    name="weather_messages",
    description="JSON messages of the current weather at a place",
    source="weather topic",
    update_frequency="continuous",
    columns=MESSAGE_COLUMNS,
    optional_columns=(TOPIC_PARTITION,),
)

TIMETABLE = RawDataset(
    name="timetable",
    description="Scheduled legs by callsign",
    source="airline schedules",
    update_frequency="daily",
    columns="""
        leg_id bigint, callsign string, origin_airport string, dest_airport string,
        scheduled_departure timestamp, scheduled_arrival timestamp
    """,
)

AIRPORTS = RawDataset(
    name="airports",
    description="The register of airfields with position and offset from UTC",
    source="airport register",
    update_frequency="on change",
    columns="""
        airport_code string, airport_name string, city string, lat double, lon double,
        utc_offset_min int
    """,
)

FILE_DATASETS = (
    STATION_HOURLY,
    FLIGHT_RECORDS,
    FLIGHT_SAMPLE,
    DELAY_MONTHLY,
    CAUSE_RELEASE,
    WEATHER_DAILY,
)
RAW_DATASETS = (
    *FILE_DATASETS,
    AIRCRAFT_MESSAGES,
    WEATHER_MESSAGES,
    TIMETABLE,
    AIRPORTS,
)
