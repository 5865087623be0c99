-- The last position sent for each aircraft and time.
SELECT * EXCLUDE (msg_offset, place)
FROM ${state_vectors}
WHERE icao24 IS NOT NULL AND time_position IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY msg_offset DESC, place DESC) = 1
