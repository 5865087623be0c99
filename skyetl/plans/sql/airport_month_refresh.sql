-- Airport totals rebuilt in full from the history and the release.
WITH newest AS ${release_facts},
merged AS (
    SELECT *, true AS released FROM newest
    UNION ALL BY NAME
    SELECT *, false AS released FROM ${monthly_facts} history ANTI JOIN newest USING (year, month, airport, carrier)
)
SELECT airport, year, month, sum(arr_flights) AS total_flights, sum(arr_del15) AS delayed_flights,
    sum(arr_delay) AS total_delay_min, sum(weather_delay) AS weather_delay_min,
    bool_or(bool_or(released)) OVER (PARTITION BY year, month) AS refreshed
FROM merged
GROUP BY 1, 2, 3
