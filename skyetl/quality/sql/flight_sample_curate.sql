-- The last valid version of each sample flight, with names and its departure in UTC.
SELECT flight_id, airline, origin_airport, o.airport_name AS origin_name, dest_airport,
    d.airport_name AS dest_name, flight_date,
    (scheduled_departure - to_minutes(o.utc_offset_min)) AT TIME ZONE 'UTC' AS departure_utc,
    departure_delay_min, arrival_delay_min, delay_cause
FROM flight_sample
LEFT JOIN airports o ON origin_airport = o.airport_code
LEFT JOIN airports d ON dest_airport = d.airport_code
WHERE (flight_id || airline || origin_airport || dest_airport || flight_date) IS NOT NULL
    AND (departure_delay_min NOT BETWEEN -120 AND 2880 OR arrival_delay_min NOT BETWEEN -120 AND 2880
        OR actual_arrival < scheduled_departure) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq_no DESC) = 1
