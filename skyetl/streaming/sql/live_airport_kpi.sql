-- Movements, estimated delay and weather risk per airport and hour.
WITH traffic AS (
    SELECT airport_code, to_timestamp(floor(epoch(movement_time) / 3600) * 3600) AS window_start,
        count(*) AS seen, count(*) FILTER (delay_seconds >= 900) AS late,
        avg(delay_seconds) / 60 AS avg_delay_min
    FROM ${live_delay_estimates}
    WHERE airport_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT airport_code, window_start, coalesce(seen, 0) AS movements, coalesce(late, 0) AS delayed_flights,
    avg_delay_min, risk_level
FROM traffic FULL JOIN ${airport_risk_levels} risks USING (airport_code, window_start)
