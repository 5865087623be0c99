-- The airlines of each route, ranked by counting those that do better.
WITH served AS (
    SELECT origin_airport, dest_airport, airline, count(*) AS flights,
        count(*) FILTER (arrival_delay_min < 15) AS punctual, punctual / count(*) AS on_time_rate
    FROM ${current_flights}
    WHERE airline IS NOT NULL AND arrival_delay_min IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT origin_airport, dest_airport, a.airline, a.flights, a.on_time_rate,
    sum(b.punctual) / sum(b.flights) AS route_on_time_rate, a.flights / sum(b.flights) AS route_share,
    (1 + count(*) FILTER ((b.on_time_rate, b.flights) > (a.on_time_rate, a.flights)))::INTEGER AS route_rank
FROM served a JOIN served b USING (origin_airport, dest_airport)
GROUP BY 1, 2, 3, 4, 5
