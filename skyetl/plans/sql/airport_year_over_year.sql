-- Each airport's monthly delay rank beside that of a year earlier.
WITH ranked AS (
    SELECT airport, year, month, sum(arr_flights) AS total_flights, sum(arr_del15) / sum(arr_flights) AS delay_rate,
        (rank() OVER (PARTITION BY year, month ORDER BY delay_rate))::INTEGER AS month_rank
    FROM ${monthly_facts}
    WHERE arr_flights > 0 AND arr_del15 IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT a.*, b.total_flights AS prior_flights, b.delay_rate AS prior_delay_rate, b.month_rank AS prior_rank
FROM ranked a LEFT JOIN ranked b ON a.airport = b.airport AND a.month = b.month AND a.year = b.year + 1
