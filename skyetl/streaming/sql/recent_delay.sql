-- Estimated delay in hours that start every 15 minutes, per airport and overall.
SELECT window_start, airport_code, count(*) AS movements,
    avg(delay_seconds) / 60 AS avg_delay_min, max(delay_seconds) / 60 AS max_delay_min
FROM (
    SELECT *, to_timestamp((floor(epoch(movement_time) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM ${live_delay_estimates}
    WHERE delay_seconds IS NOT NULL
)
GROUP BY window_start, ROLLUP (airport_code)
