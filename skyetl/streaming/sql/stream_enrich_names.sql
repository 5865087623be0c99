-- Every flight event once, with the current names of its codes.
SELECT DISTINCT seq_no, flight_id, airline, c.carrier_name AS airline_name,
    origin_airport, o.airport_name AS origin_name, dest_airport, d.airport_name AS dest_name
FROM flight_sample
LEFT JOIN ${dim_airlines} c ON airline = c.carrier_code
LEFT JOIN ${dim_airports} o ON origin_airport = o.airport_code
LEFT JOIN ${dim_airports} d ON dest_airport = d.airport_code
WHERE flight_id IS NOT NULL
