-- Every flight three times: under its airport, its airline and its route.
WITH flights AS ${current_flights}
SELECT 'route' AS grain, origin_airport, dest_airport, NULL AS airline, arrival_delay_min, delay_cause FROM flights
UNION ALL SELECT 'airport', origin_airport, NULL, NULL, arrival_delay_min, delay_cause FROM flights
UNION ALL SELECT 'airline', NULL, NULL, airline, arrival_delay_min, delay_cause FROM flights
