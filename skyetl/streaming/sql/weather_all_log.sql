-- Daily and live weather in common units.
WITH merged AS (
    SELECT 'historic' AS source, 'daily' AS event_type,
        to_timestamp(epoch(date) - 60 * utc_offset_min) AS event_time, airport_code AS airport,
        temperature_c, wind_speed_kt * 0.514444 AS wind_speed_ms, visibility_km, precip_mm, conditions
    FROM ${current_weather} JOIN airports USING (airport_code)
    UNION ALL
    SELECT 'live', 'current', dt, airport_code, round("temp"::DOUBLE - 273.15, 2), wind_speed::DOUBLE,
        visibility / 1000, coalesce(rain_1h::DOUBLE, 0) + coalesce(snow_1h::DOUBLE, 0),
        upper(trim(weather_main, ' '))
    FROM ${located_reports}
)
SELECT * REPLACE (
    CASE conditions WHEN 'THUNDERSTORM' THEN 'STORM' WHEN 'CLOUDS' THEN 'CLOUDY' ELSE conditions END AS conditions
)
FROM merged
