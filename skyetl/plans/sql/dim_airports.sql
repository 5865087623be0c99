-- The last name given for each airport code.
SELECT DISTINCT ON (airport) airport AS airport_code, airport_name
FROM delay_monthly
WHERE airport IS NOT NULL
ORDER BY airport_name IS NULL, seq_no DESC
