-- The history table's times, moved to the days on which they fall.
SELECT DISTINCT seq_no, fecha_vuelo AS flight_date, salida_programada AS scheduled_departure,
    salida_programada + to_minutes(derived_departure_delay) AS actual_departure,
    llegada_programada + to_days(floor(0.5 + (
        coalesce(tiempo_programado_vuelo, 180) - date_diff('minute', salida_programada, llegada_programada)
    ) / 1440)::INTEGER) AS scheduled_arrival,
    scheduled_arrival + to_minutes(derived_arrival_delay) AS actual_arrival
FROM ${typed_flights} JOIN ${flight_clock_delays} USING (seq_no)
WHERE fecha_vuelo IS NOT NULL
