-- Kinds of raw value per station and measurement.
WITH kinds AS (
    SELECT trim(station, ' ') AS station, field,
        CASE
            WHEN raw_text IS NULL THEN 'missing'
            WHEN TRY_CAST(regexp_extract(raw_text, '^[0-9.-]+$') AS DOUBLE) IS NOT NULL THEN 'numeric'
            WHEN raw_text = 'T' THEN 'trace'
            WHEN raw_text LIKE '%s' THEN 'suspect'
            ELSE 'other'
        END AS kind
    FROM station_hourly UNPIVOT INCLUDE NULLS (raw_text FOR field IN (
        hourly_dry_bulb_temperature, hourly_precipitation, hourly_relative_humidity,
        hourly_visibility, hourly_wind_direction, hourly_wind_speed))
)
SELECT station, field, count(*) FILTER (kind = 'missing') AS missing_values,
    count(*) FILTER (kind = 'numeric') AS numeric_values, count(*) FILTER (kind = 'trace') AS trace_values,
    count(*) FILTER (kind = 'suspect') AS suspect_values, count(*) FILTER (kind = 'other') AS other_values
FROM kinds
GROUP BY 1, 2
