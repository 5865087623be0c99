-- Runs of at least two consecutive late takeoffs of one aircraft.
SELECT icao24, min(movement_time) AS chain_start, max(movement_time) AS chain_end,
    first(airport_code ORDER BY movement_time) AS first_airport,
    last(airport_code ORDER BY movement_time) AS last_airport, count(*) AS legs,
    first(delay_seconds ORDER BY movement_time) AS first_delay_seconds,
    (sum(delay_seconds) - first_delay_seconds)::BIGINT AS knock_on_seconds
FROM (
    SELECT *, sum(if(delay_seconds >= 900, 0, 1)) OVER (PARTITION BY icao24 ORDER BY movement_time) AS breaks
    FROM ${live_delay_estimates}
    WHERE movement = 'takeoff'
)
WHERE delay_seconds >= 900
GROUP BY icao24, breaks
HAVING count(*) >= 2
