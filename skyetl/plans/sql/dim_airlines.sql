-- The last name given for each carrier code.
SELECT DISTINCT ON (carrier) carrier AS carrier_code, carrier_name
FROM delay_monthly
WHERE carrier IS NOT NULL
ORDER BY carrier_name IS NULL, seq_no DESC
