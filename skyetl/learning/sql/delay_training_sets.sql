-- Features and labels per flight, split at 1 October 2023.
SELECT flight_id, if(flight_date < DATE '2023-10-01', 'train', 'test') AS split, flight_date, airline,
    origin_airport, dest_airport, month(flight_date)::INTEGER AS month,
    hour(scheduled_departure)::INTEGER AS departure_hour,
    temperature_c, wind_speed_kt, visibility_km, precip_mm, storm_flag, arrival_delay_min,
    if(arrival_delay_min >= 15, 1, 0) AS is_delayed,
    if(arrival_delay_min >= 15 AND delay_cause = 'WEATHER', 1, 0) AS weather_delayed
FROM ${flights_with_plausible_weather}
WHERE flight_date IS NOT NULL
