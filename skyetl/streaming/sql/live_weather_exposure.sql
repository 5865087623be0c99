-- Each aircraft near an airport with each risk level reported there in the same half hour.
SELECT DISTINCT airport_code, to_timestamp(half_hour * 1800) AS window_start,
    to_timestamp(half_hour * 1800 + 1800) AS window_end, icao24, ['low', 'medium', 'high'][risk] AS risk_level
FROM (SELECT airport_code, icao24, floor(epoch(time_position) / 1800) AS half_hour FROM ${located_positions})
JOIN (SELECT airport_code, risk, floor(epoch(dt) / 1800) AS half_hour FROM ${located_reports})
    USING (airport_code, half_hour)
