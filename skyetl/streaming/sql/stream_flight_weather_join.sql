-- Positions and reports of one airport that are at most 30 minutes apart.
SELECT airport_code, icao24, time_position, on_ground, lat, lon, dt, wind_speed, visibility, weather_main
FROM ${located_positions} p JOIN ${located_reports} r USING (airport_code)
WHERE abs(epoch(time_position) - epoch(dt)) <= 1800
