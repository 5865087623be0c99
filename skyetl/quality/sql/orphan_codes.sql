-- Codes of the flights that the monthly history does not have.
SELECT field, code, count(*) AS flights, min(flight_date) AS first_date, max(flight_date) AS last_date
FROM (
    SELECT flight_date, unnest(['origin_airport', 'dest_airport', 'airline']) AS field,
        unnest([origin_airport, dest_airport, airline]) AS code
    FROM ${current_flights}
)
WHERE code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM delay_monthly WHERE code = if(field = 'airline', carrier, airport))
GROUP BY 1, 2
