-- Delays per weather condition beside the same airports' clear days.
SELECT conditions, storm_flag, count(*) AS flights, count(*) FILTER (arrival_delay_min >= 15) AS delayed_flights,
    avg(arrival_delay_min) AS avg_arrival_delay, delayed_flights / count(*) AS delay_rate,
    avg(baseline) AS avg_clear_baseline
FROM (
    SELECT *, avg(arrival_delay_min) FILTER (conditions = 'CLEAR') OVER (PARTITION BY origin_airport) AS baseline
    FROM ${flights_with_weather}
)
GROUP BY 1, 2
