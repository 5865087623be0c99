-- Every flight with its origin's weather of the day.
SELECT flight_id, airline, origin_airport, flight_date, departure_delay_min, arrival_delay_min, delay_cause,
    airport_code IS NOT NULL AS has_weather, temperature_c, wind_speed_kt, wind_direction_deg,
    visibility_km, precip_mm, storm_flag, conditions
FROM ${flights_with_weather}
