-- Totals, punctuality and reliability per carrier.
SELECT carrier, arg_max(carrier_name, seq_no) FILTER (carrier_name IS NOT NULL) AS carrier_name,
    sum(arr_flights) AS total_flights, sum(arr_del15) AS total_delayed_flights,
    sum(arr_cancelled) AS total_cancelled, sum(arr_delay) AS total_delay_minutes,
    avg(arr_del15 / nullif(arr_flights, 0)) AS avg_delay_rate,
    total_delay_minutes / nullif(total_flights, 0) AS avg_delay_per_flight,
    sum(weather_delay) AS total_weather_delay, sum(carrier_delay) AS total_carrier_delay,
    1 - total_delayed_flights / nullif(total_flights, 0) AS on_time_rate,
    CASE WHEN on_time_rate IS NOT NULL AND total_cancelled IS NOT NULL
        THEN 100 * least(1, greatest(0, on_time_rate)) * least(1, greatest(0, 1 - total_cancelled / total_flights))
    END AS reliability_score
FROM ${monthly_facts}
GROUP BY carrier
