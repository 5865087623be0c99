-- Weather risk per airport and hour.
SELECT airport_code, to_timestamp(floor(epoch(dt) / 3600) * 3600) AS window_start,
    count(*) AS reports, ['low', 'medium', 'high'][max(risk)] AS risk_level,
    max(wind_speed) AS max_wind_speed, min(visibility) AS min_visibility
FROM ${located_reports}
WHERE airport_code IS NOT NULL
GROUP BY 1, 2
