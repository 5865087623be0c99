-- Delays per route by where it stormed.
SELECT origin_airport, dest_airport,
    CASE f.storm_flag || '/' || d.storm_flag
        WHEN '1/1' THEN 'both' WHEN '1/0' THEN 'origin' WHEN '0/1' THEN 'destination' WHEN '0/0' THEN 'neither'
        ELSE 'unknown'
    END AS storm_at,
    count(*) AS flights, count(*) FILTER (arrival_delay_min >= 15) AS delayed_flights,
    avg(arrival_delay_min) AS avg_arrival_delay
FROM ${flights_with_weather} f
LEFT JOIN ${current_weather} d ON dest_airport = d.airport_code AND flight_date = d.date
WHERE origin_airport IS NOT NULL AND dest_airport IS NOT NULL
GROUP BY 1, 2, 3
