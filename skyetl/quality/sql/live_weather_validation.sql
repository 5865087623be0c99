-- The live feed's daily means beside the daily history.
WITH live AS (
    SELECT airport_code, ((dt AT TIME ZONE 'UTC') + to_minutes(utc_offset_min))::DATE AS date, count(*) AS reports,
        avg("temp") - 273.15 AS live_temperature_c, avg(wind_speed) / 0.514444 AS live_wind_kt
    FROM ${located_reports}
    WHERE airport_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT live.*, temperature_c AS history_temperature_c, wind_speed_kt AS history_wind_kt,
    CASE WHEN abs(live_temperature_c - temperature_c) > 5 THEN 'differs'
        WHEN abs(live_temperature_c - temperature_c) <= 5 THEN 'agrees' ELSE 'unchecked' END AS verdict
FROM live LEFT JOIN ${current_weather} history USING (airport_code, date)
