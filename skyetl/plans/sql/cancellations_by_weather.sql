-- Cancellations and diversions per city on stormy, wet and dry days.
WITH city_days AS (
    SELECT city, date, max(CASE WHEN storm_flag = 1 THEN 3 WHEN precip_mm > 0 THEN 2 ELSE 1 END) AS worst
    FROM ${current_weather} JOIN airports USING (airport_code)
    GROUP BY 1, 2
)
SELECT ciudad_origen, coalesce(['dry', 'wet', 'storm'][worst], 'unknown') AS day_weather, count(*) AS flights,
    count(*) FILTER (cancelado) AS cancelled, count(*) FILTER (codigo_cancelacion = 'B') AS weather_cancelled,
    count(*) FILTER (desviado) AS diverted, sum(retraso_clima) AS weather_minutes
FROM (SELECT DISTINCT * FROM ${dated_flights}) LEFT JOIN city_days ON ciudad_origen = city AND fecha_vuelo = date
GROUP BY 1, 2
