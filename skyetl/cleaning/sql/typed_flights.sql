-- Every flight record with typed values.
SELECT
    trim(airline_name, ' ') AS aerolinea,
    trim(origin_city, ' ') AS ciudad_origen,
    trim(destination_city, ' ') AS ciudad_destino,
    diverted_flag IS NOT DISTINCT FROM 'Diverted' AS desviado,
    coalesce(cancelled_flag <> 'Not Cancelled', false) AS cancelado,
    CASE WHEN cancelado THEN cancellation_code END AS codigo_cancelacion,
    day AS fecha_vuelo,
    day + TRY_CAST(regexp_extract(trim(scheduled_departure_time, ' '), '^([01][0-9]|2[0-3]):[0-5][0-9]$') AS TIME)
        AS salida_programada,
    day + TRY_CAST(regexp_extract(trim(actual_departure_time, ' '), '^([01][0-9]|2[0-3]):[0-5][0-9]$') AS TIME)
        AS salida_real,
    day + TRY_CAST(regexp_extract(trim(scheduled_arrival_time, ' '), '^([01][0-9]|2[0-3]):[0-5][0-9]$') AS TIME)
        AS llegada_programada,
    day + TRY_CAST(regexp_extract(trim(actual_arrival_time, ' '), '^([01][0-9]|2[0-3]):[0-5][0-9]$') AS TIME)
        AS llegada_real,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(departure_delay_minutes, '^ *[+-]?[0-9.]+ *$') AS DOUBLE)) AS INTEGER)
        AS retraso_salida,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(arrival_delay_minutes, '^ *[+-]?[0-9.]+ *$') AS DOUBLE)) AS INTEGER)
        AS retraso_llegada,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(scheduled_elapsed_time_minutes, '^ *[+-]?[0-9.]+ *$') AS DOUBLE)) AS INTEGER)
        AS tiempo_programado_vuelo,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(actual_elapsed_time_minutes, '^ *[+-]?[0-9.]+ *$') AS DOUBLE)) AS INTEGER)
        AS tiempo_real_vuelo,
    coalesce(
        TRY_CAST(split_part(weather_delay_hh_mm, ':', 1) AS DOUBLE) * 60
        + TRY_CAST(split_part(weather_delay_hh_mm, ':', 2) AS DOUBLE), 0)::FLOAT AS retraso_clima,
    coalesce(
        TRY_CAST(split_part(nas_delay_hh_mm, ':', 1) AS DOUBLE) * 60
        + TRY_CAST(split_part(nas_delay_hh_mm, ':', 2) AS DOUBLE), 0)::FLOAT AS retraso_nas,
    coalesce(
        TRY_CAST(split_part(carrier_delay_hh_mm, ':', 1) AS DOUBLE) * 60
        + TRY_CAST(split_part(carrier_delay_hh_mm, ':', 2) AS DOUBLE), 0)::FLOAT AS retraso_aerolinea,
    coalesce(
        TRY_CAST(split_part(late_aircraft_delay_hh_mm, ':', 1) AS DOUBLE) * 60
        + TRY_CAST(split_part(late_aircraft_delay_hh_mm, ':', 2) AS DOUBLE), 0)::FLOAT AS retraso_aeronave_tardia,
    coalesce(
        TRY_CAST(split_part(security_delay_hh_mm, ':', 1) AS DOUBLE) * 60
        + TRY_CAST(split_part(security_delay_hh_mm, ':', 2) AS DOUBLE), 0)::FLOAT AS retraso_seguridad,
    seq_no
FROM (
    SELECT *, TRY_CAST(regexp_extract(flight_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS day
    FROM flight_records
)
