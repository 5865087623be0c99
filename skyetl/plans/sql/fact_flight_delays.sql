-- Monthly facts with rates and cause shares.
SELECT airport, carrier, year, month, (month + 2) // 3 AS quarter, airport_name, carrier_name,
    arr_flights AS total_flights, arr_del15 AS delayed_flights, arr_cancelled AS cancelled_flights,
    arr_diverted AS diverted_flights, arr_delay AS total_delay_minutes,
    carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
    arr_del15 / nullif(arr_flights, 0) AS delay_rate,
    arr_cancelled / nullif(arr_flights, 0) AS cancellation_rate,
    arr_delay / nullif(arr_flights, 0) AS avg_delay_per_flight,
    100 * weather_delay / nullif(arr_delay, 0) AS weather_delay_pct,
    100 * carrier_delay / nullif(arr_delay, 0) AS carrier_delay_pct
FROM ${monthly_facts}
