-- Vectors and exactly counted aircraft per hour and map cell, and per hour.
SELECT hour_start, cell_lat, cell_lon, count(*) AS vectors, count(DISTINCT icao24) AS aircraft
FROM (
    SELECT icao24, to_timestamp(floor(epoch(time_position) / 3600) * 3600) AS hour_start,
        (floor(latitude / 5) * 5)::INTEGER AS cell_lat, (floor(longitude / 5) * 5)::INTEGER AS cell_lon
    FROM ${state_vectors}
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
GROUP BY GROUPING SETS ((hour_start, cell_lat, cell_lon), (hour_start))
