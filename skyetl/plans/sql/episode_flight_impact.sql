-- Departure delays during and up to three hours after each episode.
SELECT airport_code, started_at, ended_at, if(scheduled_departure > ended_at, 'recovery', 'during') AS phase,
    count(*) AS flights, count(*) FILTER (departure_delay_min >= 15) AS delayed_departures,
    avg(departure_delay_min) AS avg_departure_delay
FROM ${airport_nearest_station} n
JOIN ${bad_weather_episodes} e ON station = estacion_m
JOIN ${current_flights} f
    ON origin_airport = airport_code AND scheduled_departure BETWEEN started_at AND ended_at + INTERVAL 3 HOUR
GROUP BY 1, 2, 3, 4
