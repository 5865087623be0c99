-- Every flight with the last observation of the three hours up to its scheduled departure.
SELECT flight_id, origin_airport, scheduled_departure, station, fecha_medicion AS observed_at,
    temp_ambiente, precipitacion, visibilidad, velocidad_viento, tipo_condicion_climatica
FROM ${current_flights} f
LEFT JOIN ${airport_nearest_station} n ON origin_airport = airport_code
LEFT JOIN ${station_observations} o
    ON station = estacion_m AND fecha_medicion BETWEEN scheduled_departure - INTERVAL 3 HOUR AND scheduled_departure
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY fecha_medicion DESC) = 1
