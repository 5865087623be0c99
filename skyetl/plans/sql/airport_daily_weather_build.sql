-- Daily airport weather from the hourly reports of the nearest station.
WITH observations AS (
    SELECT *, row_number() OVER (
        PARTITION BY estacion_m, date_trunc('hour', fecha_medicion) ORDER BY precipitacion DESC NULLS LAST
    ) = 1 AS wettest_of_hour
    FROM ${station_observations}
)
SELECT airport_code, fecha_medicion::DATE AS date, count(*) AS observations,
    avg(temp_ambiente) FILTER (abs(temp_ambiente) <= 60) AS temperature_c,
    avg(velocidad_viento) / 0.514444 AS wind_speed_kt, avg(visibilidad) AS visibility_km,
    sum(precipitacion) FILTER (wettest_of_hour) AS precip_mm,
    max(if(hourly_present_weather_type LIKE '%TS%', 1, 0)) AS storm_flag
FROM ${airport_nearest_station} JOIN observations ON station = estacion_m
GROUP BY 1, 2
