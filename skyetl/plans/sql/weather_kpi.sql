-- Weather minutes beside all delay minutes per airport.
SELECT airport, airport_name, sum(weather_delay) AS weather_delay_min, sum(arr_delay) AS total_delay_min
FROM delay_monthly
GROUP BY ALL
