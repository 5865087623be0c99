-- Typed flights with a date and an origin city, repeats included.
SELECT * FROM ${typed_flights} WHERE fecha_vuelo IS NOT NULL AND ciudad_origen IS NOT NULL
