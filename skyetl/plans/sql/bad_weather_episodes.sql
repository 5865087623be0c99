-- Series of a station's bad observations that are at most two hours apart.
WITH bad AS (
    SELECT *, if(fecha_medicion - lag(fecha_medicion) OVER (PARTITION BY estacion_m ORDER BY fecha_medicion)
        <= INTERVAL 2 HOUR, 0, 1) AS opens
    FROM ${station_observations}
    WHERE tipo_condicion_climatica IN (2, 3, 5) OR velocidad_viento >= 15 OR visibilidad < 1.6::FLOAT
)
SELECT estacion_m, min(fecha_medicion) AS started_at, max(fecha_medicion) AS ended_at,
    count(*) AS observations, min(visibilidad) AS min_visibility, max(velocidad_viento) AS max_wind
FROM (SELECT *, sum(opens) OVER (PARTITION BY estacion_m ORDER BY fecha_medicion) AS episode FROM bad)
GROUP BY estacion_m, episode
