-- The last flight of each date, city and airline, and how many records had that key.
SELECT * EXCLUDE (seq_no), count(*) OVER (PARTITION BY fecha_vuelo, ciudad_origen, aerolinea) AS rows_merged
FROM ${dated_flights}
WHERE aerolinea IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fecha_vuelo, ciudad_origen, aerolinea ORDER BY seq_no DESC) = 1
