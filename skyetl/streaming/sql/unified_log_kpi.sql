-- Flights, live traffic and the highest weather risk per airport and local day.
WITH traffic AS (
    SELECT origin_airport AS airport, scheduled_departure::DATE AS date, flight_id, arrival_delay_min, NULL AS icao24
    FROM ${current_flights} JOIN airports ON origin_airport = airport_code
    WHERE scheduled_departure IS NOT NULL
    UNION ALL
    SELECT airport_code, (time_position AT TIME ZONE 'UTC' + to_minutes(utc_offset_min))::DATE, NULL, NULL, icao24
    FROM ${located_positions} JOIN airports USING (airport_code)
), risks AS (
    SELECT airport, (event_time AT TIME ZONE 'UTC' + to_minutes(utc_offset_min))::DATE AS date,
        CASE
            WHEN bool_or(conditions IN ('STORM', 'SNOW') OR wind_speed_ms >= 15 OR visibility_km < 1.6) THEN 'high'
            WHEN bool_or(conditions = 'RAIN' OR wind_speed_ms >= 8 OR visibility_km < 5) THEN 'medium'
            ELSE 'low'
        END AS risk_level
    FROM ${weather_all_log} JOIN airports ON airport = airport_code
    GROUP BY 1, 2
)
SELECT airport, date, count(flight_id) AS flights, count(*) FILTER (arrival_delay_min >= 15) AS delayed_flights,
    avg(arrival_delay_min) AS avg_arrival_delay, count(icao24) AS positions, count(DISTINCT icao24) AS aircraft,
    risk_level
FROM traffic LEFT JOIN risks USING (airport, date)
GROUP BY airport, date, risk_level
