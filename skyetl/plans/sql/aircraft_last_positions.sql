-- The five newest positions of every aircraft.
SELECT icao24, (row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC))::INTEGER AS recency,
    time_position, callsign, longitude, latitude, baro_altitude, on_ground, velocity
FROM ${aircraft_stream_ingest}
QUALIFY recency <= 5
