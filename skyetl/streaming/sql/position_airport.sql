-- The nearest airport of each live position.
SELECT icao24, time_position, airport_code, airport_name, distance_km FROM ${located_positions}
