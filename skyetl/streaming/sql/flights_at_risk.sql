-- Aircraft per airport and hour by the highest risk known at their positions.
WITH exposed AS (
    SELECT p.airport_code, icao24, time_position, risk
    FROM ${located_positions} p
    LEFT JOIN ${located_reports} r
        ON p.airport_code = r.airport_code AND epoch(time_position) - epoch(dt) BETWEEN 0 AND 3600
    WHERE p.airport_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY dt DESC, risk DESC) = 1
), hourly AS (
    SELECT airport_code, to_timestamp(floor(epoch(time_position) / 3600) * 3600) AS window_start,
        icao24, max(risk) AS risk
    FROM exposed
    GROUP BY 1, 2, 3
)
SELECT airport_code, window_start, count(*) AS aircraft,
    count(*) FILTER (risk = 3) AS high_risk, count(*) FILTER (risk = 2) AS medium_risk,
    count(*) FILTER (risk = 1) AS low_risk, count(*) FILTER (risk IS NULL) AS unknown_risk
FROM hourly
GROUP BY 1, 2
