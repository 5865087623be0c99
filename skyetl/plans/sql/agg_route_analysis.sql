-- Delays and causes per route and airline.
SELECT origin_airport, dest_airport, airline, count(*)::INTEGER AS total_flights,
    (count(*) FILTER (arrival_delay_min >= 15))::INTEGER AS delayed_flights,
    avg(arrival_delay_min) AS avg_delay_minutes,
    (count(*) FILTER (delay_cause = 'WEATHER'))::INTEGER AS weather_delays,
    (count(*) FILTER (delay_cause = 'CARRIER'))::INTEGER AS carrier_delays,
    delayed_flights / total_flights AS delay_rate
FROM ${current_flights}
WHERE origin_airport IS NOT NULL AND dest_airport IS NOT NULL AND airline IS NOT NULL
GROUP BY 1, 2, 3
