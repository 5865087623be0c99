-- Each airport's day joined with its flights of that day and the six before.
WITH known AS ${current_flights}
SELECT d.origin_airport, d.flight_date,
    count(*) FILTER (f.flight_date = d.flight_date) AS flights,
    count(*) FILTER (f.flight_date = d.flight_date AND arrival_delay_min >= 15) AS delayed_flights,
    avg(arrival_delay_min) FILTER (f.flight_date = d.flight_date) AS avg_arrival_delay,
    count(*) AS flights_7d, count(*) FILTER (arrival_delay_min >= 15) AS delayed_flights_7d,
    avg(arrival_delay_min) AS avg_arrival_delay_7d
FROM (SELECT DISTINCT origin_airport, flight_date FROM known) d
JOIN known f ON f.origin_airport = d.origin_airport AND d.flight_date - f.flight_date BETWEEN 0 AND 6
GROUP BY 1, 2
