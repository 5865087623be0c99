-- Valid and invalid rows per dataset and rule.
WITH faults (dataset, lacking, outside, contradicts) AS (
    SELECT 'flight_sample', (flight_id || airline || origin_airport || dest_airport || flight_date) IS NULL,
        departure_delay_min NOT BETWEEN -120 AND 2880 OR arrival_delay_min NOT BETWEEN -120 AND 2880,
        actual_arrival < scheduled_departure
    FROM flight_sample
    UNION ALL
    SELECT 'weather_daily', airport_code IS NULL OR date IS NULL,
        abs(temperature_c) > 60 OR wind_speed_kt NOT BETWEEN 0 AND 150 OR visibility_km NOT BETWEEN 0 AND 100,
        storm_flag = 1 AND upper(trim(conditions, ' ')) <> 'STORM' AND precip_mm < 10
    FROM weather_daily
    UNION ALL
    SELECT 'delay_monthly', (airport || carrier || year || month) IS NULL,
        month NOT BETWEEN 1 AND 12
            OR least(carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay) < 0,
        arr_del15 > arr_flights
    FROM delay_monthly
), verdicts AS (
    SELECT dataset, faults.dataset IS NOT NULL AS is_row,
        unnest(['required', 'range', 'consistency', 'all']) AS rule_name,
        unnest([lacking, outside, contradicts, lacking OR outside OR contradicts]) AS fails
    FROM (VALUES ('flight_sample'), ('weather_daily'), ('delay_monthly')) t (dataset)
    LEFT JOIN faults USING (dataset)
)
SELECT dataset, rule_name, count(*) FILTER (is_row AND fails IS NOT TRUE) AS valid_rows,
    count(*) FILTER (fails) AS invalid_rows, 100 * valid_rows / nullif(valid_rows + invalid_rows, 0) AS valid_pct
FROM verdicts
GROUP BY 1, 2
