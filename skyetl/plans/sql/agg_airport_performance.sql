-- Totals and weather impact per airport.
SELECT airport, arg_max(airport_name, seq_no) FILTER (airport_name IS NOT NULL) AS airport_name,
    sum(arr_flights) AS total_flights, sum(arr_del15) AS total_delayed_flights,
    sum(arr_cancelled) AS total_cancelled, sum(arr_delay) AS total_delay_minutes,
    sum(weather_delay) AS total_weather_delay, sum(carrier_delay) AS total_carrier_delay,
    avg(arr_del15 / nullif(arr_flights, 0)) AS avg_delay_rate,
    total_delay_minutes / nullif(total_flights, 0) AS avg_delay_per_flight,
    CASE WHEN total_weather_delay IS NOT NULL AND total_delay_minutes <> 0
        THEN 100 * least(1, greatest(0, total_weather_delay / total_delay_minutes))
    END AS weather_impact_score
FROM ${monthly_facts}
GROUP BY airport
