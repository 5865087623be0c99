-- Historic departures before 2024 and live takeoffs from then on, per airport.
WITH departures AS (
    SELECT airport_code, 'batch' AS layer, departure_delay_min::DOUBLE AS delay_min
    FROM ${current_flights} JOIN airports ON origin_airport = airport_code
    WHERE departure_delay_min IS NOT NULL
        AND scheduled_departure - to_minutes(utc_offset_min) < TIMESTAMP '2024-01-01'
    UNION ALL
    SELECT airport_code, 'speed', delay_seconds / 60
    FROM ${live_delay_estimates}
    WHERE movement = 'takeoff' AND scheduled_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT airport_code, count(*) FILTER (layer = 'batch') AS batch_flights,
    count(*) FILTER (layer = 'speed') AS speed_flights,
    count(*) FILTER (delay_min >= 15) AS delayed_flights, avg(delay_min) AS avg_delay_min
FROM departures
GROUP BY 1
