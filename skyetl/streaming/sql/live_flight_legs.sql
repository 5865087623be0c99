-- Every takeoff with the aircraft's next movement, and the weather risk at both ends.
WITH steps AS (
    SELECT *, lead(e) OVER (PARTITION BY icao24 ORDER BY movement_time) AS after FROM ${live_delay_estimates} e
), legs AS (
    SELECT *, if(after.movement = 'landing' AND epoch(after.movement_time) - epoch(movement_time) <= 86400, after, NULL) AS landed
    FROM steps
    WHERE movement = 'takeoff'
), risks AS MATERIALIZED ${airport_risk_levels}
SELECT icao24, movement_time AS departed_at, callsign,
    CASE WHEN landed IS NOT NULL THEN 'arrived' WHEN after IS NULL THEN 'open' ELSE 'lost' END AS status,
    legs.airport_code AS origin_airport, landed.airport_code AS dest_airport, landed.movement_time AS arrived_at,
    delay_seconds AS departure_delay_seconds, landed.delay_seconds AS arrival_delay_seconds,
    o.risk_level AS origin_risk, d.risk_level AS dest_risk
FROM legs
LEFT JOIN risks o ON o.airport_code = legs.airport_code AND epoch(o.window_start) = floor(epoch(movement_time) / 3600) * 3600
LEFT JOIN risks d ON d.airport_code = landed.airport_code
    AND epoch(d.window_start) = floor(epoch(landed.movement_time) / 3600) * 3600
