-- The last version of each station report.
SELECT *
FROM ${keyed_reports}
QUALIFY row_number() OVER (PARTITION BY estacion_m, fecha_medicion ORDER BY seq_no DESC) = 1
