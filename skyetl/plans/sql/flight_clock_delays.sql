-- Delays derived from clock times beside the reported ones.
WITH clocks AS (
    SELECT DISTINCT seq_no,
        epoch(TRY_CAST(regexp_extract(trim(COLUMNS('_time$'), ' '), '^([01][0-9]|2[0-3]):[0-5][0-9]$') AS TIME))
    FROM flight_records
), differences AS (
    SELECT seq_no, ((actual_departure_time - scheduled_departure_time) / 60)::INTEGER AS d,
        ((actual_arrival_time - scheduled_arrival_time) / 60)::INTEGER AS a
    FROM clocks
)
SELECT DISTINCT seq_no,
    CASE WHEN d < -720 THEN d + 1440 WHEN d > 720 THEN d - 1440 ELSE d END AS derived_departure_delay,
    CASE WHEN a < -720 THEN a + 1440 WHEN a > 720 THEN a - 1440 ELSE a END AS derived_arrival_delay,
    retraso_salida AS reported_departure_delay, retraso_llegada AS reported_arrival_delay,
    (derived_departure_delay <> retraso_salida OR derived_arrival_delay <> retraso_llegada) IS TRUE AS disagrees
FROM differences JOIN ${typed_flights} typed USING (seq_no)
