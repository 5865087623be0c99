-- The last version of each flight and date, with its severity.
SELECT flight_id, flight_date, origin_airport, dest_airport, airline,
    departure_delay_min::DOUBLE AS departure_delay_min, arrival_delay_min::DOUBLE AS arrival_delay_min,
    (arrival_delay_min >= 15)::INTEGER AS is_delayed,
    CASE
        WHEN arrival_delay_min >= 120 THEN 'SEVERE'
        WHEN arrival_delay_min >= 45 THEN 'MODERATE'
        WHEN arrival_delay_min >= 15 THEN 'MINOR'
        WHEN arrival_delay_min < 15 THEN 'ON_TIME'
    END AS delay_severity
FROM flight_sample
WHERE flight_id IS NOT NULL AND flight_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight_id, flight_date ORDER BY seq_no DESC) = 1
