-- Distinct aircraft per airport in the hour that starts at each quarter.
SELECT airport_code, to_timestamp((floor(epoch(time_position) / 900) - back) * 900) AS window_start,
    to_timestamp((floor(epoch(time_position) / 900) - back) * 900 + 3600) AS window_end,
    count(DISTINCT icao24) FILTER (NOT s.on_ground) AS airborne,
    count(DISTINCT icao24) FILTER (s.on_ground) AS on_ground
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM ${located_positions}) s
WHERE s.on_ground IS NOT NULL AND airport_code IS NOT NULL
GROUP BY 1, 2, 3
