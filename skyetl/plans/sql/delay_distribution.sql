-- Exact delay percentiles per airport, airline and route.
SELECT grain, origin_airport, dest_airport, airline, count(*) AS flights,
    min(arrival_delay_min) AS min_delay, max(arrival_delay_min) AS max_delay,
    quantile_cont(arrival_delay_min, 0.5) AS p50, quantile_cont(arrival_delay_min, 0.9) AS p90,
    quantile_cont(arrival_delay_min, 0.95) AS p95
FROM ${flights_by_grain}
WHERE arrival_delay_min IS NOT NULL
GROUP BY ALL
