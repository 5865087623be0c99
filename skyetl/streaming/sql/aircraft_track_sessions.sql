-- Series of one aircraft's positions that are less than 30 minutes apart.
WITH steps AS (
    SELECT *,
        coalesce(epoch(time_position) - epoch(lag(time_position) OVER w) >= 1800, true) AS opens,
        lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon
    FROM ${aircraft_stream_ingest}
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW w AS (PARTITION BY icao24 ORDER BY time_position)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY icao24 ORDER BY time_position) AS track,
        12742 * asin(least(1, sqrt(sin(radians(lat - latitude) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ^ 2))) AS km
    FROM steps
)
SELECT icao24, min(time_position) AS track_start, max(time_position) AS track_end, count(*) AS positions,
    sum(if(opens, 0, km)) AS distance_km, max(baro_altitude) AS max_altitude
FROM numbered
GROUP BY icao24, track
