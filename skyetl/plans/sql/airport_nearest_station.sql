-- The nearest station within 50 km, which is less than half a degree of latitude.
WITH stations AS (
    SELECT estacion_m AS station, arg_max(lat, fecha_medicion)::DOUBLE AS y, arg_max(lon, fecha_medicion)::DOUBLE AS x
    FROM ${station_observations}
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY 1
), nearest AS (
    SELECT airport_code, station,
        12742 * asin(least(1, sqrt(sin(radians(lat - y) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(y)) * sin(radians(lon - x) / 2) ^ 2))) AS distance_km
    FROM airports JOIN stations ON lat BETWEEN y - 0.5 AND y + 0.5
    WHERE distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY distance_km, station) = 1
)
SELECT airport_code, station, distance_km FROM airports LEFT JOIN nearest USING (airport_code)
