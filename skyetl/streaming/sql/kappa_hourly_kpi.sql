-- Live movements and scheduled departures per airport and hour, with the risk that the weather log gives.
WITH weather AS MATERIALIZED (
    SELECT source, airport AS airport_code, epoch(event_time) AS seconds,
        CASE
            WHEN conditions IN ('STORM', 'SNOW') OR wind_speed_ms >= 15 OR visibility_km < 1.6 THEN 3
            WHEN conditions = 'RAIN' OR wind_speed_ms >= 8 OR visibility_km < 5 THEN 2
            ELSE 1
        END AS risk
    FROM ${weather_all_log}
    WHERE airport IS NOT NULL
), live_risks AS (
    SELECT airport_code, to_timestamp(floor(seconds / 3600) * 3600) AS window_start, max(risk) AS risk
    FROM weather
    WHERE source = 'live'
    GROUP BY 1, 2
), departures AS (
    SELECT airport_code, floor((epoch(scheduled_departure) - 60 * utc_offset_min) / 3600) * 3600 AS hour_start,
        count(*) AS flights, count(*) FILTER (departure_delay_min >= 15) AS late, avg(departure_delay_min) AS mean
    FROM ${current_flights} JOIN airports ON origin_airport = airport_code
    WHERE scheduled_departure IS NOT NULL
    GROUP BY 1, 2
)
SELECT 'live' AS source, airport_code, window_start, coalesce(movements, 0) AS movements,
    coalesce(delayed_flights, 0) AS delayed_flights, avg_delay_min, ['low', 'medium', 'high'][risk] AS risk_level
FROM (FROM ${live_airport_kpi} WHERE movements > 0) FULL JOIN live_risks USING (airport_code, window_start)
UNION ALL
SELECT 'historic', d.airport_code, to_timestamp(hour_start), flights, late, mean, ['low', 'medium', 'high'][risk]
FROM departures d
LEFT JOIN (FROM weather WHERE source = 'historic') w
    ON w.airport_code = d.airport_code AND hour_start >= seconds AND hour_start < seconds + 86400
