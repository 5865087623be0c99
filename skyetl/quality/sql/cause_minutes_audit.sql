-- Kinds of cause duration per airline and cause.
WITH texts AS (
    SELECT trim(airline_name, ' ') AS airline_name,
        unnest(['WEATHER', 'NAS', 'CARRIER', 'LATE_AIRCRAFT', 'SECURITY']) AS cause,
        unnest([weather_delay_hh_mm, nas_delay_hh_mm, carrier_delay_hh_mm, late_aircraft_delay_hh_mm,
            security_delay_hh_mm]) AS hh_mm
    FROM (SELECT DISTINCT * FROM flight_records)
), parsed AS (
    SELECT *, TRY_CAST(split_part(hh_mm, ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(hh_mm, ':', 2) AS DOUBLE) AS span
    FROM texts
)
SELECT airline_name, cause, count(*) FILTER (span <> 0) AS nonzero_values,
    count(*) FILTER (span = 0) AS true_zeros, count(*) FILTER (hh_mm IS NULL OR hh_mm = '-') AS missing_values,
    count(*) FILTER (span IS NULL AND hh_mm <> '-') AS unreadable_values, coalesce(sum(span), 0) AS total_minutes
FROM parsed
GROUP BY 1, 2
