-- Minutes and share of the five causes.
SELECT *, 100 * total_minutes / nullif(sum(total_minutes) OVER (), 0) AS percentage
FROM (
    SELECT unnest(['CARRIER', 'WEATHER', 'NAS', 'SECURITY', 'LATE_AIRCRAFT']) AS delay_cause,
        coalesce(unnest([sum(carrier_delay), sum(weather_delay), sum(nas_delay), sum(security_delay),
            sum(late_aircraft_delay)]), 0) AS total_minutes
    FROM ${monthly_facts}
)
