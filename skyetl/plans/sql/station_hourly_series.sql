-- Hourly means per station, interpolated between measured hours that are at most six apart.
WITH hours AS MATERIALIZED (
    SELECT estacion_m, floor(epoch(fecha_medicion) / 3600)::BIGINT AS h, count(*) AS observations,
        avg(temp_ambiente) FILTER (temp_ambiente BETWEEN -60 AND 60) AS temperature_c,
        avg(velocidad_viento) FILTER (velocidad_viento BETWEEN 0 AND 77) AS wind_speed_ms,
        avg(visibilidad) FILTER (visibilidad BETWEEN 0 AND 100) AS visibility_km
    FROM ${station_observations}
    GROUP BY 1, 2
), grid AS (
    SELECT estacion_m, h, observations, unnest([1, 2, 3]) AS measure,
        unnest([temperature_c, wind_speed_ms, visibility_km]) AS measured
    FROM (SELECT DISTINCT estacion_m, unnest(range(h, h + 6)) AS h FROM hours) LEFT JOIN hours USING (estacion_m, h)
), around AS (
    SELECT *, max(if(measured IS NULL, NULL, h)) OVER earlier AS h0, last_value(measured IGNORE NULLS) OVER earlier AS v0,
        min(if(measured IS NULL, NULL, h)) OVER later AS h1, last_value(measured IGNORE NULLS) OVER later AS v1
    FROM grid
    WINDOW earlier AS (PARTITION BY estacion_m, measure ORDER BY h), later AS (PARTITION BY estacion_m, measure ORDER BY h DESC)
), series AS (
    SELECT *, coalesce(measured, if(h1 - h0 <= 6, v0 + (v1 - v0) * (h - h0) / (h1 - h0), NULL)) AS exact,
        if(abs(exact) <= 1e-6, 0, exact) AS v
    FROM around
)
SELECT estacion_m, make_timestamp(h * 3600000000) AS hour_start, coalesce(max(observations), 0) AS observations,
    max(v) FILTER (measure = 1) AS temperature_c, max(v) FILTER (measure = 2) AS wind_speed_ms,
    max(v) FILTER (measure = 3) AS visibility_km, (count(v) - count(measured))::INTEGER AS filled_values
FROM series
GROUP BY 1, 2
HAVING count(v) + count(series.observations) > 0
