-- Each station's newest observation and how far it lags.
SELECT estacion_m, fecha_medicion, nombre_estacion_m, temp_ambiente, precipitacion, visibilidad,
    velocidad_viento, tipo_condicion_climatica,
    floor((epoch(max(fecha_medicion) OVER ()) - epoch(fecha_medicion)) / 60)::BIGINT AS minutes_behind
FROM ${station_observations}
QUALIFY fecha_medicion = max(fecha_medicion) OVER (PARTITION BY estacion_m)
