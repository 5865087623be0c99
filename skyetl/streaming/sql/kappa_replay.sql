-- Delayed flights per airport from 15 and from 30 minutes.
SELECT origin_airport, count(*) AS flights_v1, count(*) AS flights_v2,
    count(*) FILTER (arrival_delay_min >= 15) AS delayed_v1,
    count(*) FILTER (arrival_delay_min >= 30) AS delayed_v2
FROM ${current_flights}
WHERE origin_airport IS NOT NULL
GROUP BY 1
