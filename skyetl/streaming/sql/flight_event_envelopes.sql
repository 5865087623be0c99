-- The unified flight log without its payloads.
SELECT 'historic' AS source, 'flight' AS event_type, flight_id AS entity_id,
    (scheduled_departure - to_minutes(utc_offset_min)) AT TIME ZONE 'UTC' AS event_time,
    origin_airport AS airport
FROM ${current_flights} JOIN airports ON origin_airport = airport_code
WHERE scheduled_departure IS NOT NULL
UNION ALL
SELECT 'live', 'position', icao24, time_position, airport_code FROM ${located_positions}
