"""Column descriptions for the data catalog, covering the input datasets and the history and live tables."""

from __future__ import annotations

from skyetl.functions.delays import CAUSE_COLUMNS

_CAUSES = {
    column: cause.lower().replace("_", " ") for cause, column in CAUSE_COLUMNS.items()
}

_INPUT_COLUMNS = {
    "seq_no": "Order of arrival; equal numbers are copies",
    "delivered_on": "Day on which the record's file came",
    "station": "Weather station id",
    "date": "Local day or time of the weather",
    "name": "Station name",
    "latitude": "Latitude in degrees",
    "longitude": "Longitude in degrees",
    "elevation": "Station elevation in m",
    "hourly_altimeter_setting": "Altimeter setting in hPa",
    "hourly_dew_point_temperature": "Dew point in Celsius",
    "hourly_dry_bulb_temperature": "Air temperature in Celsius",
    "hourly_precipitation": "Precipitation of the past hour in mm; T is a trace",
    "hourly_present_weather_type": "Present-weather abbreviations",
    "hourly_pressure_change": "Signed change of pressure",
    "hourly_pressure_tendency": "Pressure tendency code, 0 to 8",
    "hourly_relative_humidity": "Relative humidity in percent",
    "hourly_sky_conditions": "Cloud layers",
    "hourly_sea_level_pressure": "Sea-level pressure in hPa",
    "hourly_visibility": "Visibility in km",
    "hourly_wet_bulb_temperature": "Wet-bulb temperature in Celsius",
    "hourly_wind_direction": "Wind direction in degrees",
    "hourly_wind_gust_speed": "Gust speed in m/s",
    "hourly_wind_speed": "Wind speed in m/s",
    "report_type": "Kind of station report",
    "remarks": "Observer's free text",
    "airline_name": "Airline name",
    "origin_city": "City of departure",
    "destination_city": "City of arrival",
    "diverted_flag": "Diverted or Not Diverted",
    "cancelled_flag": "Cancelled or Not Cancelled",
    "cancellation_code": "A carrier, B weather, C air system, D security",
    "flight_date": "Local day of the flight",
    "scheduled_departure_time": "Scheduled departure, HH:mm at the origin",
    "actual_departure_time": "Actual departure, HH:mm at the origin",
    "scheduled_arrival_time": "Scheduled arrival, HH:mm at the destination",
    "actual_arrival_time": "Actual arrival, HH:mm at the destination",
    "departure_delay_minutes": "Reported departure delay in minutes",
    "arrival_delay_minutes": "Reported arrival delay in minutes",
    "scheduled_elapsed_time_minutes": "Scheduled duration in minutes",
    "actual_elapsed_time_minutes": "Actual duration in minutes",
    **{
        f"{column}_hh_mm": f"Delay with cause {cause}, as hours:minutes"
        for column, cause in _CAUSES.items()
    },
    "flight_id": "Flight id",
    "airline": "Carrier code",
    "origin_airport": "Code of the airport of departure",
    "dest_airport": "Code of the airport of arrival",
    "scheduled_departure": "Scheduled time of departure",
    "actual_departure": "Actual time of departure",
    "scheduled_arrival": "Scheduled time of arrival",
    "actual_arrival": "Actual time of arrival",
    "departure_delay_min": "Departure delay in minutes, negative if early",
    "arrival_delay_min": "Arrival delay in minutes, negative if early",
    "delay_cause": "Main cause of the delay",
    "year": "Calendar year",
    "month": "Calendar month, 1 to 12",
    "airport": "Airport code",
    "airport_name": "Airport name",
    "carrier": "Carrier code",
    "carrier_name": "Carrier name",
    "arr_flights": "Arriving flights",
    "arr_del15": "Arrivals at least 15 minutes late",
    "arr_cancelled": "Cancelled arrivals",
    "arr_diverted": "Diverted arrivals",
    "arr_delay": "Total minutes of arrival delay",
    **{
        column: f"Minutes of delay with cause {cause}"
        for column, cause in _CAUSES.items()
    },
    "avg_arr_delay_min": "Minutes of delay per flight",
    "pct_arr_del15": "Fraction of arrivals that were late",
    "airport_code": "Airport code",
    "temperature_c": "Temperature in Celsius",
    "wind_speed_kt": "Wind speed in knots",
    "wind_direction_deg": "Wind direction in degrees",
    "visibility_km": "Visibility in km",
    "precip_mm": "Precipitation in mm",
    "storm_flag": "1 on a day with a storm, else 0",
    "conditions": "Prevailing weather, such as CLEAR or STORM",
    "msg_offset": "Place of the message in its topic",
    "received_at": "Instant at which the message arrived",
    "value": "The message as JSON",
    "leg_id": "Id of the scheduled leg",
    "callsign": "Callsign, starting with the carrier code",
    "city": "City that the airport serves",
    "lat": "Latitude in degrees",
    "lon": "Longitude in degrees",
    "utc_offset_min": "Minutes that local time is ahead of UTC",
}

_HISTORY_COLUMNS = {
    "id_vuelo": "Flight id",
    "aerolinea": "Airline",
    "codigo_aerolinea": "Carrier code",
    "aeropuerto": "Airport name",
    "codigo_aeropuerto": "Airport code",
    "codigo_aeropuerto_origen": "Origin airport code",
    "codigo_aeropuerto_destino": "Destination airport code",
    "ciudad_origen": "Origin city",
    "ciudad_destino": "Destination city",
    "desviado": "Whether the flight was diverted",
    "cancelado": "Whether the flight was cancelled",
    "codigo_cancelacion": "Cause of a cancellation: A carrier, B weather, C air system, D security",
    "fecha": "First day of the month",
    "fecha_vuelo": "Flight date",
    "salida_programada": "Scheduled departure, local time",
    "salida_real": "Actual departure, local time",
    "llegada_programada": "Scheduled arrival, local time",
    "llegada_real": "Actual arrival, local time",
    "retraso_salida": "Departure delay in minutes",
    "retraso_llegada": "Arrival delay in minutes",
    "causa_retraso": "Cause of the delay",
    "tiempo_programado_vuelo": "Scheduled elapsed minutes",
    "tiempo_real_vuelo": "Actual elapsed minutes",
    **{
        f"{prefix}_{suffix}": f"Minutes of delay caused by {cause}"
        for prefix in ("retraso", "retrasos")
        for suffix, cause in (
            ("clima", "the weather"),
            ("nas", "the air system"),
            ("aerolinea", "the carrier"),
            ("aeronave_tardia", "a late aircraft"),
            ("seguridad", "security"),
        )
    },
    "vuelos_llegados": "Arrivals",
    "vuelos_retraso_15min": "Arrivals at least 15 minutes late",
    "vuelos_desviados": "Diverted flights",
    "vuelos_cancelados": "Cancelled flights",
    "total_retrasos": "Minutes of delay from all causes",
    "retraso_promedio_llegada": "Minutes of delay per flight",
    "pct_vuelos_retraso_15min": "Percentage of arrivals that were late",
    "estacion_m": "Weather station id",
    "nombre_estacion_m": "Station name",
    "fecha_medicion": "Local time of the observation",
    "elev": "Station elevation in m",
    "ajuste_barometrico": "Altimeter setting in hPa",
    "temp_punto_rocio": "Dew point in Celsius",
    "temp_ambiente": "Air temperature in Celsius",
    "temperatura_bulbo_humedo": "Wet-bulb temperature in Celsius",
    "precipitacion": "Precipitation of the past hour in mm; 0.001 is a trace",
    "tipo_condicion_climatica": "Weather type: 1 rain, 2 snow, 3 fog, 4 mist, 5 thunderstorm, else 0",
    "cambio_presion_atmosferica": "Signed change of pressure",
    "tendencia_presion": "Pressure tendency code, 0 to 8",
    "presion_nivel_mar": "Sea-level pressure in hPa",
    "humedad_relativa": "Relative humidity in percent",
    "condiciones_cielo": "Cloud layers",
    "visibilidad": "Visibility in km",
    "direccion_viento": "Wind direction in degrees",
    "velocidad_viento": "Wind speed in m/s",
    "velocidad_rafaga_viento": "Gust speed in m/s",
}

_LIVE_COLUMNS = {
    "icao24": "Transponder address of the aircraft",
    "time_position": "Instant of the position",
    "origin_country": "Country in which the aircraft is registered",
    "baro_altitude": "Barometric altitude in m",
    "geo_altitude": "Geometric altitude in m",
    "velocity": "Speed over ground in m/s",
    "true_track": "Course in degrees",
    "dt": "Instant of the report",
    "temp": "Temperature in Kelvin",
    "humidity": "Relative humidity in percent",
    "clouds": "Cloud cover in percent",
    "visibility": "Visibility in m",
    "wind_speed": "Wind speed in m/s",
    "wind_deg": "Wind direction in degrees",
    "wind_gust": "Gust speed in m/s",
    "rain_1h": "Rain of the past hour in mm",
    "snow_1h": "Snow of the past hour in mm",
    "weather_main": "Kind of weather, such as Rain or Fog",
    "weather_description": "The weather in words",
}

GLOSSARY = _INPUT_COLUMNS | _HISTORY_COLUMNS | _LIVE_COLUMNS


def get_column_description(column: str, dataset_description: str) -> str:
    """Return the dataset description, followed by the column's glossary entry if there is one."""
    return (
        f"{dataset_description}. {GLOSSARY[column]}"
        if column in GLOSSARY
        else dataset_description
    )
