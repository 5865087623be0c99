-- The other flights of each flight's origin, airline and route, up to two hours before it is due.
WITH flights AS MATERIALIZED (
    SELECT flight_id, origin_airport, dest_airport, airline,
        epoch_us(scheduled_departure - to_minutes(utc_offset_min + 120)) AS known,
        epoch_us(actual_departure - to_minutes(utc_offset_min)) AS departed,
        epoch_us(actual_arrival - to_minutes(utc_offset_min)) AS arrived,
        if(departure_delay_min BETWEEN -120 AND 2880, departure_delay_min, NULL) AS departure_delay,
        if(arrival_delay_min BETWEEN -120 AND 2880, arrival_delay_min, NULL) AS arrival_delay
    FROM ${current_flights} JOIN airports ON origin_airport = airport_code
), origins AS (
    SELECT f.flight_id, count(o.departure_delay) AS origin_flights, avg(o.departure_delay) AS origin_avg_delay
    FROM flights f LEFT JOIN flights o ON o.origin_airport = f.origin_airport AND o.flight_id <> f.flight_id
        AND o.departed < f.known AND o.departed >= f.known - 21600000000
    GROUP BY 1
), airlines AS (
    SELECT f.flight_id, count(o.arrival_delay) AS airline_flights, avg(o.arrival_delay) AS airline_avg_delay
    FROM flights f LEFT JOIN flights o ON o.airline = f.airline AND o.flight_id <> f.flight_id
        AND o.arrived < f.known AND o.arrived >= f.known - 86400000000
    GROUP BY 1
), routes AS (
    SELECT f.flight_id, count(o.arrival_delay) AS route_flights, avg(o.arrival_delay) AS route_avg_delay
    FROM flights f LEFT JOIN flights o ON o.origin_airport = f.origin_airport AND o.dest_airport = f.dest_airport
        AND o.flight_id <> f.flight_id AND o.arrived < f.known AND o.arrived >= f.known - 30 * 86400000000
    GROUP BY 1
)
SELECT *
FROM (SELECT flight_id, make_timestamp(known) AT TIME ZONE 'UTC' AS known_at FROM flights WHERE known IS NOT NULL)
JOIN origins USING (flight_id) JOIN airlines USING (flight_id) JOIN routes USING (flight_id)
