-- The last report sent for each place and time.
SELECT * EXCLUDE (readable, msg_offset)
FROM ${weather_events}
WHERE lat IS NOT NULL AND lon IS NOT NULL AND dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lat, lon, dt ORDER BY msg_offset DESC) = 1
