-- The last version of each airport's day.
SELECT DISTINCT ON (airport_code, date) * REPLACE (upper(trim(conditions, ' ')) AS conditions)
FROM weather_daily
WHERE airport_code IS NOT NULL AND date IS NOT NULL
ORDER BY seq_no DESC
