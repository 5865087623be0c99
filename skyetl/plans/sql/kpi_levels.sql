-- Delay KPIs for the network, airports, airlines and routes.
SELECT grain, origin_airport, dest_airport, airline, count(*) AS flights,
    count(*) FILTER (arrival_delay_min >= 15) AS delayed_flights,
    count(*) FILTER (arrival_delay_min >= 15 AND delay_cause = 'WEATHER') AS weather_delayed,
    avg(arrival_delay_min) AS avg_arrival_delay, delayed_flights / count(*) AS delay_rate
FROM (
    SELECT * FROM ${flights_by_grain}
    UNION ALL SELECT 'total', NULL, NULL, NULL, arrival_delay_min, delay_cause FROM ${current_flights}
)
GROUP BY 1, 2, 3, 4
