-- Historic delay, current risk and aircraft on the ground per airport.
WITH history AS (
    SELECT airport AS airport_code, sum(arr_del15) / nullif(sum(arr_flights), 0) AS delay_rate,
        sum(weather_delay) / nullif(sum(arr_delay), 0) AS weather_share
    FROM ${monthly_facts}
    GROUP BY 1
), sky AS (
    SELECT DISTINCT ON (airport_code) airport_code, dt, risk FROM ${located_reports} ORDER BY dt DESC, risk DESC
), apron AS (
    SELECT airport_code, count(*) FILTER (on_ground) AS parked
    FROM (SELECT DISTINCT ON (icao24) * FROM ${located_positions} ORDER BY time_position DESC)
    GROUP BY 1
)
SELECT airport_code, airport_name, delay_rate, weather_share, dt AS weather_at,
    ['low', 'medium', 'high'][risk] AS risk_level, coalesce(parked, 0) AS aircraft_on_ground
FROM airports JOIN history USING (airport_code)
LEFT JOIN sky USING (airport_code)
LEFT JOIN apron USING (airport_code)
