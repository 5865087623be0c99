-- The last version of each sample flight.
SELECT DISTINCT ON (flight_id) * FROM flight_sample WHERE flight_id IS NOT NULL ORDER BY seq_no DESC
