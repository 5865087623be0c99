-- Network-wide flights and delay minutes per month.
SELECT year, month, sum(arr_flights) AS total_flights, sum(arr_del15) AS total_delayed_flights,
    sum(arr_delay) AS total_delay_minutes, sum(weather_delay) AS weather_delay_minutes,
    sum(carrier_delay) AS carrier_delay_minutes, sum(nas_delay) AS nas_delay_minutes,
    sum(late_aircraft_delay) AS late_aircraft_delay_minutes,
    avg(arr_del15 / nullif(arr_flights, 0)) AS avg_delay_rate,
    CASE WHEN year BETWEEN 1000 AND 9999 THEN make_date(year, month, 1) END AS date
FROM ${monthly_facts}
GROUP BY year, month
