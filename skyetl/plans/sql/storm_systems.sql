-- Storm days grouped by the earliest storm day that they can be reached from.
WITH RECURSIVE storms AS MATERIALIZED (
    SELECT airport_code, date, lat, lon, row_number() OVER (ORDER BY date, airport_code) AS id
    FROM ${current_weather} JOIN airports USING (airport_code)
    WHERE storm_flag = 1
), links AS MATERIALIZED (
    SELECT a.id AS here, b.id AS there
    FROM storms a JOIN storms b ON b.date BETWEEN a.date - 1 AND a.date + 1
    WHERE 12742 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2))) <= 100
), reached (origin, id) AS (
    SELECT id, id FROM storms
    UNION
    SELECT origin, there FROM reached JOIN links ON id = here WHERE there > origin
), members AS (
    SELECT storms.*, origin
    FROM storms JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
)
SELECT min(date) AS first_date, arg_min(airport_code, id) AS first_airport, max(date) AS last_date,
    count(DISTINCT airport_code) AS airport_count, count(DISTINCT id) AS storm_days,
    count(flight_id) AS flights, count(*) FILTER (arrival_delay_min >= 15) AS delayed_flights
FROM members LEFT JOIN ${current_flights} f ON airport_code = origin_airport AND date = flight_date
GROUP BY origin
