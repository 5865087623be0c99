-- Departure delays by the weather observed just before departure.
SELECT tipo_condicion_climatica,
    CASE WHEN visibilidad >= 5 THEN 'good' WHEN visibilidad >= 1.6::FLOAT THEN 'reduced'
        WHEN visibilidad IS NOT NULL THEN 'poor' ELSE 'unknown' END AS visibility_band,
    count(*) AS flights, count(*) FILTER (departure_delay_min >= 15) AS delayed_departures,
    count(*) FILTER (delay_cause = 'WEATHER') AS weather_caused, avg(departure_delay_min) AS avg_departure_delay
FROM ${departure_weather_asof} observed JOIN ${current_flights} f USING (flight_id)
WHERE observed_at IS NOT NULL
GROUP BY 1, 2
