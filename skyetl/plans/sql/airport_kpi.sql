-- Flights, delays and weather minutes per airport and month.
SELECT airport, airport_name, year, month, sum(trunc(arr_flights))::BIGINT AS total_flights,
    sum(trunc(arr_del15))::BIGINT AS delayed_flights, avg(avg_arr_delay_min) AS avg_delay_min,
    sum(arr_delay) AS total_delay_min, sum(weather_delay) AS weather_delay_min
FROM delay_monthly
GROUP BY ALL
