-- Live reports with their risk, from 1 to 3, and the nearest airport within 10 km.
WITH reports AS ${weather_stream_ingest},
nearest AS (
    SELECT p.lat, p.lon, a.airport_code, a.utc_offset_min,
        12742 * asin(least(1, sqrt(sin(radians(a.lat - p.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(p.lat)) * sin(radians(a.lon - p.lon) / 2) ^ 2))) AS km
    FROM (SELECT DISTINCT lat, lon FROM reports) p JOIN airports a ON a.lat BETWEEN p.lat - 0.1 AND p.lat + 0.1
    WHERE abs(p.lat) <= 90 AND abs(p.lon) <= 180 AND km <= 10
    QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY km, a.airport_code) = 1
)
SELECT *,
    CASE
        WHEN weather_main IN ('Thunderstorm', 'Snow') OR wind_speed >= 15 OR visibility < 1600 THEN 3
        WHEN weather_main = 'Rain' OR wind_speed >= 8 OR visibility < 5000 THEN 2
        ELSE 1
    END AS risk
FROM reports LEFT JOIN nearest USING (lat, lon)
