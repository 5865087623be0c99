-- The records without a key, and why.
SELECT *, count(*) AS copies
FROM (
    SELECT 'flight_records' AS dataset, seq_no,
        CASE WHEN fecha_vuelo IS NULL THEN 'bad_date' WHEN ciudad_origen IS NULL THEN 'no_origin'
            WHEN aerolinea IS NULL THEN 'no_airline' END AS reason
    FROM ${typed_flights}
    UNION ALL
    SELECT 'delay_monthly', seq_no,
        CASE WHEN (year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12) IS NOT TRUE THEN 'bad_date'
            WHEN airport IS NULL THEN 'no_airport' WHEN carrier IS NULL THEN 'no_carrier' END
    FROM delay_monthly
    UNION ALL
    SELECT 'flight_sample', seq_no, 'no_flight_id' FROM flight_sample WHERE flight_id IS NULL
    UNION ALL
    SELECT 'station_hourly', seq_no, if(station IS NULL, 'no_station', 'bad_date')
    FROM station_hourly ANTI JOIN ${keyed_reports} keyed USING (seq_no)
)
WHERE reason IS NOT NULL
GROUP BY ALL
