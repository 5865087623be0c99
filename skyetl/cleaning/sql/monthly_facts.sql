-- The last version of each month, airport and carrier.
SELECT DISTINCT ON (year, month, airport, carrier) *
FROM delay_monthly
WHERE airport IS NOT NULL AND carrier IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
ORDER BY seq_no DESC
