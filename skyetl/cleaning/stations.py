"""Parse and deduplicate weather station reports."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim

from skyetl.functions import is_true, alias_columns, all_not_null
from skyetl.functions.parsing import reading, strict_wall_clock
from skyetl.functions.weather import weather_type_code
from skyetl.operators.versions import latest_per_key
from skyetl.sinks.spec import TableSpec, by_month
from skyetl.sources.csv_files import order_columns

STATION_HISTORY = TableSpec(
    name="hist_estaciones_m",
    description="Cleaned weather station observations, newest first per station",
    columns="""
        estacion_m string, fecha_medicion timestamp_ntz, nombre_estacion_m string,
        lat float, lon float, elev float, ajuste_barometrico float, temp_punto_rocio float,
        temp_ambiente float, precipitacion float, tipo_condicion_climatica int,
        cambio_presion_atmosferica string, tendencia_presion float, humedad_relativa float,
        condiciones_cielo string, presion_nivel_mar float, visibilidad float,
        temperatura_bulbo_humedo float, direccion_viento float, velocidad_rafaga_viento float,
        velocidad_viento float
    """,
    partitioning=by_month("fecha_medicion"),
    key=("estacion_m", "fecha_medicion"),
    version=("seq_no",),
    delivered_at="file_time",
    hidden="thunder boolean",
    newest_first="fecha_medicion",
)


@cache
def _report_columns() -> list[Column]:
    return alias_columns(
        estacion_m=trim("station"),
        fecha_medicion=strict_wall_clock("date"),
        nombre_estacion_m=trim("name"),
        lat=reading("latitude"),
        lon=reading("longitude"),
        elev=reading("elevation"),
        ajuste_barometrico=reading("hourly_altimeter_setting"),
        temp_punto_rocio=reading("hourly_dew_point_temperature"),
        temp_ambiente=reading("hourly_dry_bulb_temperature"),
        precipitacion=reading("hourly_precipitation"),
        tipo_condicion_climatica=weather_type_code("hourly_present_weather_type"),
        cambio_presion_atmosferica=trim("hourly_pressure_change"),
        tendencia_presion=reading("hourly_pressure_tendency"),
        humedad_relativa=reading("hourly_relative_humidity"),
        condiciones_cielo=trim("hourly_sky_conditions"),
        presion_nivel_mar=reading("hourly_sea_level_pressure"),
        visibilidad=reading("hourly_visibility"),
        temperatura_bulbo_humedo=reading("hourly_wet_bulb_temperature"),
        direccion_viento=reading("hourly_wind_direction"),
        velocidad_rafaga_viento=reading("hourly_wind_gust_speed"),
        velocidad_viento=reading("hourly_wind_speed"),
        thunder=is_true(col("hourly_present_weather_type").contains("TS")),
    )


def typed_reports(reports: DataFrame) -> DataFrame:
    """Parse every station report into the ``STATION_HISTORY`` schema.

    The weather type code classifies a thunderstorm with rain as rain, so a separate ``thunder``
    flag records whether a thunderstorm was reported.
    """
    return reports.select(*_report_columns(), *order_columns(reports))


def parse_valid_reports(reports: DataFrame) -> DataFrame:
    """Parse reports and drop those with a null station or timestamp. All versions are kept."""
    return typed_reports(reports).filter(all_not_null(*STATION_HISTORY.key))


def station_observations(reports: DataFrame) -> DataFrame:
    """Return the latest report per station and observation time."""
    return latest_per_key(parse_valid_reports(reports), STATION_HISTORY.key)
