-- What the deliveries from 2024 on do to the keys of each station.
WITH versions AS (
    SELECT estacion_m, fecha_medicion, seq_no, delivered_on >= DATE '2024-01-01' AS is_new,
        json_array(*COLUMNS(* EXCLUDE (hourly_present_weather_type, delivered_on, seq_no)))::VARCHAR AS readings
    FROM ${keyed_reports}
), outcomes AS (
    SELECT estacion_m, bool_or(is_new) AS delivered,
        arg_max(readings, seq_no) FILTER (NOT is_new) AS earlier, arg_max(readings, seq_no) AS later
    FROM versions
    GROUP BY estacion_m, fecha_medicion
)
SELECT estacion_m, count(earlier) AS rows_before, count(*) FILTER (earlier IS NULL) AS inserted,
    count(*) FILTER (earlier <> later) AS updated,
    count(*) FILTER (delivered AND earlier = later) AS unchanged, count(*) AS rows_after
FROM outcomes
GROUP BY 1
