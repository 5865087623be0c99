-- Each flight against the other airlines' flights from its airport and day, per airline and risk.
WITH rated AS (
    SELECT airline, origin_airport, flight_date, arrival_delay_min AS delay,
        CASE
            WHEN conditions IN ('STORM', 'SNOW') OR wind_speed_kt * 0.514444 >= 15 OR visibility_km < 1.6 THEN 'high'
            WHEN conditions = 'RAIN' OR wind_speed_kt * 0.514444 >= 8 OR visibility_km < 5 THEN 'medium'
            ELSE 'low'
        END AS risk_level
    FROM ${flights_with_weather}
    WHERE airline IS NOT NULL AND airport_code IS NOT NULL AND arrival_delay_min BETWEEN -120 AND 2880
), compared AS (
    SELECT *, delay - (
        SELECT avg(o.delay) FROM rated o
        WHERE o.origin_airport = r.origin_airport AND o.flight_date = r.flight_date AND o.airline <> r.airline
    ) AS excess
    FROM rated r
)
SELECT airline, risk_level, count(*) AS flights, avg((delay >= 15)::INTEGER) AS delay_rate,
    avg(delay) AS avg_arrival_delay, count(excess) AS compared_flights, avg(excess) AS excess_delay
FROM compared
GROUP BY 1, 2
