-- Positions with the nearest airport within 10 km, which is less than 0.1 degrees of latitude.
WITH positions AS ${aircraft_stream_ingest},
nearest AS (
    SELECT icao24, time_position, airport_code, airport_name,
        12742 * asin(least(1, sqrt(sin(radians(lat - latitude) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ^ 2)))
            AS distance_km
    FROM positions JOIN airports ON lat BETWEEN latitude - 0.1 AND latitude + 0.1
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY distance_km, airport_code) = 1
)
SELECT * FROM positions LEFT JOIN nearest USING (icao24, time_position)
