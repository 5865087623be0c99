-- Monthly arrival statistics from the flight-level file.
SELECT date_trunc('month', fecha_vuelo)::DATE AS month_start, ciudad_destino AS destination_city,
    aerolinea AS airline_name, count(*) AS arr_flights, count(*) FILTER (late) AS arr_del15,
    count(*) FILTER (cancelado) AS arr_cancelled, count(*) FILTER (desviado) AS arr_diverted,
    coalesce(sum(retraso_llegada) FILTER (late), 0)::BIGINT AS arr_delay,
    coalesce(sum(retraso_aerolinea) FILTER (late), 0) AS carrier_delay,
    coalesce(sum(retraso_clima) FILTER (late), 0) AS weather_delay,
    coalesce(sum(retraso_nas) FILTER (late), 0) AS nas_delay,
    coalesce(sum(retraso_seguridad) FILTER (late), 0) AS security_delay,
    coalesce(sum(retraso_aeronave_tardia) FILTER (late), 0) AS late_aircraft_delay
FROM (SELECT DISTINCT *, retraso_llegada >= 15 AS late FROM ${dated_flights})
GROUP BY 1, 2, 3
