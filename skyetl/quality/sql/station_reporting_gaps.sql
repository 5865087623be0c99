-- Consecutive reports of a station that are more than three hours apart.
SELECT estacion_m AS station,
    lag(fecha_medicion) OVER (PARTITION BY estacion_m ORDER BY fecha_medicion) AS gap_start,
    fecha_medicion AS gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM ${keyed_reports}
QUALIFY gap_seconds > 10800
