-- The correlation of delay with each weather variable, per airport and overall.
SELECT origin_airport, "variable", count(*) AS pairs,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM (
    SELECT origin_airport, arrival_delay_min AS y,
        unnest(['temperature_c', 'wind_speed_kt', 'visibility_km', 'precip_mm']) AS "variable",
        unnest([temperature_c, wind_speed_kt, visibility_km, precip_mm]) AS x
    FROM ${flights_with_plausible_weather}
)
WHERE x IS NOT NULL
GROUP BY "variable", ROLLUP (origin_airport)
