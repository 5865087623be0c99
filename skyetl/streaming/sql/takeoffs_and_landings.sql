-- Positions whose on_ground differs from that of a position at most 30 minutes before.
SELECT icao24, time_position AS movement_time, if(on_ground, 'landing', 'takeoff') AS movement,
    nullif(trim(p.callsign, ' '), '') AS callsign,
    if(on_ground, p.airport_code, lag(p.airport_code) OVER track) AS airport_code
FROM ${located_positions} p
WHERE on_ground IS NOT NULL
WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
QUALIFY on_ground <> lag(on_ground) OVER track
    AND epoch(time_position) - epoch(lag(time_position) OVER track) <= 1800
