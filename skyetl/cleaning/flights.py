"""Parse and deduplicate the flight-level file and the flight sample."""

from __future__ import annotations

from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim, when

from skyetl.functions import is_true, alias_columns, all_not_null
from skyetl.functions.parsing import (
    clock_on_date,
    duration_minutes,
    strict_date,
    whole_number,
)
from skyetl.operators.versions import latest_per_key
from skyetl.sinks.spec import TableSpec, by_month
from skyetl.sources.csv_files import order_columns
from skyetl.sources.raw import FLIGHT_SAMPLE

FLIGHT_HISTORY = TableSpec(
    name="hist_retraso_vuelos",
    description="The last flight per date, origin city and airline, with delay minutes by cause",
    columns="""
        aerolinea string, ciudad_origen string, ciudad_destino string, desviado boolean,
        cancelado boolean, codigo_cancelacion string, fecha_vuelo date,
        salida_programada timestamp_ntz, salida_real timestamp_ntz,
        llegada_programada timestamp_ntz, llegada_real timestamp_ntz,
        retraso_salida int, retraso_llegada int, tiempo_programado_vuelo int, tiempo_real_vuelo int,
        retraso_clima float, retraso_nas float, retraso_aerolinea float,
        retraso_aeronave_tardia float, retraso_seguridad float
    """,
    partitioning=by_month("fecha_vuelo"),
    key=("fecha_vuelo", "ciudad_origen", "aerolinea"),
    version=("seq_no",),
    delivered_at="file_time",
)

CURATED_FLIGHTS = replace(
    FLIGHT_HISTORY,
    name="curated_flights",
    description="Every flight of the flight-level file, with delay minutes by cause",
    key=(),
)

SAMPLE_HISTORY = TableSpec(
    name="hist_retraso_vuelos_muestra",
    description="The last version of each sample flight",
    columns="""
        id_vuelo string, codigo_aeropuerto_origen string, codigo_aeropuerto_destino string,
        aerolinea string, fecha_vuelo date, salida_programada timestamp_ntz,
        salida_real timestamp_ntz, llegada_programada timestamp_ntz, llegada_real timestamp_ntz,
        retraso_salida int, retraso_llegada int, causa_retraso string
    """,
    partitioning=by_month("fecha_vuelo"),
    key=("id_vuelo",),
    version=("seq_no",),
    delivered_at="file_time",
    keys_move=True,
)

# Maps each SAMPLE_HISTORY column to its source column in the sample file.
_SAMPLE_COLUMN_MAPPING = {
    "id_vuelo": "flight_id",
    "codigo_aeropuerto_origen": "origin_airport",
    "codigo_aeropuerto_destino": "dest_airport",
    "aerolinea": "airline",
    "fecha_vuelo": "flight_date",
    "salida_programada": "scheduled_departure",
    "salida_real": "actual_departure",
    "llegada_programada": "scheduled_arrival",
    "llegada_real": "actual_arrival",
    "retraso_salida": "departure_delay_min",
    "retraso_llegada": "arrival_delay_min",
    "causa_retraso": "delay_cause",
}


def _cause_minutes(col_name: str) -> Column:
    return coalesce(duration_minutes(col_name), lit(0.0)).cast("float")


@cache
def _flight_columns() -> list[Column]:
    is_cancelled = is_true(col("cancelled_flag") != "Not Cancelled")
    return alias_columns(
        aerolinea=trim("airline_name"),
        ciudad_origen=trim("origin_city"),
        ciudad_destino=trim("destination_city"),
        desviado=is_true(col("diverted_flag") == "Diverted"),
        cancelado=is_cancelled,
        codigo_cancelacion=when(is_cancelled, col("cancellation_code")),
        fecha_vuelo="day",
        salida_programada=clock_on_date("day", "scheduled_departure_time"),
        salida_real=clock_on_date("day", "actual_departure_time"),
        llegada_programada=clock_on_date("day", "scheduled_arrival_time"),
        llegada_real=clock_on_date("day", "actual_arrival_time"),
        retraso_salida=whole_number("departure_delay_minutes"),
        retraso_llegada=whole_number("arrival_delay_minutes"),
        tiempo_programado_vuelo=whole_number("scheduled_elapsed_time_minutes"),
        tiempo_real_vuelo=whole_number("actual_elapsed_time_minutes"),
        retraso_clima=_cause_minutes("weather_delay_hh_mm"),
        retraso_nas=_cause_minutes("nas_delay_hh_mm"),
        retraso_aerolinea=_cause_minutes("carrier_delay_hh_mm"),
        retraso_aeronave_tardia=_cause_minutes("late_aircraft_delay_hh_mm"),
        retraso_seguridad=_cause_minutes("security_delay_hh_mm"),
    )


def typed_flights(records: DataFrame) -> DataFrame:
    """Parse every flight-level record into the ``FLIGHT_HISTORY`` schema.

    All four timestamps use the flight date, even for flights that cross midnight. Missing or
    unparseable delay-cause minutes default to 0.
    """
    return records.withColumn("day", strict_date("flight_date")).select(
        *_flight_columns(), *order_columns(records)
    )


def parse_valid_flights(records: DataFrame) -> DataFrame:
    """Parse flights and drop those with a null date or origin city. Duplicates are kept."""
    return typed_flights(records).filter(all_not_null("fecha_vuelo", "ciudad_origen"))


def deduplicate_flights(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``seq_no`` and the given columns from ``parse_valid_flights``, deduplicating redelivered records."""
    return parse_valid_flights(records).select("seq_no", *columns).distinct()


def typed_sample(sample: DataFrame) -> DataFrame:
    """Map every flight sample record to the ``SAMPLE_HISTORY`` schema."""
    return sample.select(
        *alias_columns(**_SAMPLE_COLUMN_MAPPING), *order_columns(sample)
    )


def get_latest_flights_from_history(history_df: DataFrame) -> DataFrame:
    """Map versioned ``SAMPLE_HISTORY`` rows to the schema returned by ``get_latest_flights``."""
    return history_df.withColumnsRenamed(_SAMPLE_COLUMN_MAPPING).select(
        *FLIGHT_SAMPLE.types
    )


def get_latest_flights(sample: DataFrame) -> DataFrame:
    """Return the latest version of each sample flight with a non-null id."""
    return latest_per_key(sample.filter(all_not_null("flight_id")), ["flight_id"])
