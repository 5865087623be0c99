-- Each movement with the nearest fitting leg of the timetable.
WITH stops AS (
    SELECT leg_id, callsign, 'takeoff' AS movement, origin_airport AS airport_code,
        scheduled_departure AS scheduled_time
    FROM timetable
    UNION ALL
    SELECT leg_id, callsign, 'landing', dest_airport, scheduled_arrival FROM timetable
)
SELECT m.*, leg_id, scheduled_time,
    trunc(epoch(movement_time) - epoch(scheduled_time))::BIGINT AS delay_seconds
FROM ${takeoffs_and_landings} m
LEFT JOIN stops s
    ON m.callsign = s.callsign AND m.movement = s.movement AND m.airport_code = s.airport_code
    AND epoch(movement_time) - epoch(scheduled_time) BETWEEN -3600 AND 21600
QUALIFY row_number() OVER (
    PARTITION BY icao24, movement_time ORDER BY abs(epoch(movement_time) - epoch(scheduled_time)), leg_id
) = 1
