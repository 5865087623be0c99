-- Typed station reports that have a station and a time, in all their versions.
SELECT
    trim(station, ' ') AS estacion_m,
    try_strptime(date, '%Y-%m-%dT%H:%M:%S') AS fecha_medicion,
    trim(name, ' ') AS nombre_estacion_m,
    TRY_CAST(if(latitude = 'T', '0.001',
        regexp_extract(latitude, '^[0-9.-]+$')) AS FLOAT) AS lat,
    TRY_CAST(if(longitude = 'T', '0.001',
        regexp_extract(longitude, '^[0-9.-]+$')) AS FLOAT) AS lon,
    TRY_CAST(if(elevation = 'T', '0.001',
        regexp_extract(elevation, '^[0-9.-]+$')) AS FLOAT) AS elev,
    TRY_CAST(if(hourly_altimeter_setting = 'T', '0.001',
        regexp_extract(hourly_altimeter_setting, '^[0-9.-]+$')) AS FLOAT) AS ajuste_barometrico,
    TRY_CAST(if(hourly_dew_point_temperature = 'T', '0.001',
        regexp_extract(hourly_dew_point_temperature, '^[0-9.-]+$')) AS FLOAT) AS temp_punto_rocio,
    TRY_CAST(if(hourly_dry_bulb_temperature = 'T', '0.001',
        regexp_extract(hourly_dry_bulb_temperature, '^[0-9.-]+$')) AS FLOAT) AS temp_ambiente,
    TRY_CAST(if(hourly_precipitation = 'T', '0.001',
        regexp_extract(hourly_precipitation, '^[0-9.-]+$')) AS FLOAT) AS precipitacion,
    CASE
        WHEN hourly_present_weather_type LIKE '%RA%' THEN 1
        WHEN hourly_present_weather_type LIKE '%SN%' THEN 2
        WHEN hourly_present_weather_type LIKE '%FG%' THEN 3
        WHEN hourly_present_weather_type LIKE '%BR%' THEN 4
        WHEN hourly_present_weather_type LIKE '%TS%' THEN 5
        ELSE 0
    END AS tipo_condicion_climatica,
    trim(hourly_pressure_change, ' ') AS cambio_presion_atmosferica,
    TRY_CAST(if(hourly_pressure_tendency = 'T', '0.001',
        regexp_extract(hourly_pressure_tendency, '^[0-9.-]+$')) AS FLOAT) AS tendencia_presion,
    TRY_CAST(if(hourly_relative_humidity = 'T', '0.001',
        regexp_extract(hourly_relative_humidity, '^[0-9.-]+$')) AS FLOAT) AS humedad_relativa,
    trim(hourly_sky_conditions, ' ') AS condiciones_cielo,
    TRY_CAST(if(hourly_sea_level_pressure = 'T', '0.001',
        regexp_extract(hourly_sea_level_pressure, '^[0-9.-]+$')) AS FLOAT) AS presion_nivel_mar,
    TRY_CAST(if(hourly_visibility = 'T', '0.001',
        regexp_extract(hourly_visibility, '^[0-9.-]+$')) AS FLOAT) AS visibilidad,
    TRY_CAST(if(hourly_wet_bulb_temperature = 'T', '0.001',
        regexp_extract(hourly_wet_bulb_temperature, '^[0-9.-]+$')) AS FLOAT) AS temperatura_bulbo_humedo,
    TRY_CAST(if(hourly_wind_direction = 'T', '0.001',
        regexp_extract(hourly_wind_direction, '^[0-9.-]+$')) AS FLOAT) AS direccion_viento,
    TRY_CAST(if(hourly_wind_gust_speed = 'T', '0.001',
        regexp_extract(hourly_wind_gust_speed, '^[0-9.-]+$')) AS FLOAT) AS velocidad_rafaga_viento,
    TRY_CAST(if(hourly_wind_speed = 'T', '0.001',
        regexp_extract(hourly_wind_speed, '^[0-9.-]+$')) AS FLOAT) AS velocidad_viento,
    hourly_present_weather_type,
    delivered_on,
    seq_no
FROM station_hourly
WHERE station IS NOT NULL AND strftime(fecha_medicion, '%Y-%m-%dT%H:%M:%S') = date
