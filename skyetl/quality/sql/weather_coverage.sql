-- Every day of 2019 to 2023 per airport, looked up in the daily weather.
WITH calendar AS (
    SELECT airport, DATE '2019-01-01' + unnest(range(1826))::INTEGER AS date
    FROM (SELECT DISTINCT airport FROM delay_monthly WHERE airport IS NOT NULL)
), marked AS (
    SELECT airport, date, year(date)::INTEGER AS year, seen IS NULL AS missing,
        count(seen) OVER (PARTITION BY airport ORDER BY date) AS stretch
    FROM calendar
    LEFT JOIN (SELECT DISTINCT airport_code AS airport, date, true AS seen FROM weather_daily) USING (airport, date)
), runs AS (
    SELECT *, count(*) FILTER (missing) OVER (PARTITION BY airport, year, stretch) AS run FROM marked
)
SELECT airport, year, (count(*) FILTER (NOT missing))::INTEGER AS days_present,
    (count(*) FILTER (missing))::INTEGER AS days_missing, min(date) FILTER (missing) AS first_missing,
    max(run)::INTEGER AS longest_missing_run
FROM runs
GROUP BY 1, 2
