-- Delays in buckets of 15 minutes under each condition.
SELECT *, flights / sum(flights) OVER (PARTITION BY conditions) AS share,
    sum(flights) OVER (PARTITION BY conditions ORDER BY bucket_start)
        / sum(flights) OVER (PARTITION BY conditions) AS cumulative_share
FROM (
    SELECT conditions, (floor(arrival_delay_min / 15) * 15)::INTEGER AS bucket_start, count(*) AS flights
    FROM ${flights_with_weather}
    WHERE arrival_delay_min IS NOT NULL
    GROUP BY 1, 2
)
