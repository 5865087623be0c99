-- Delay KPIs per airport and quarter of the day.
SELECT origin_airport,
    coalesce(['night', 'morning', 'afternoon', 'evening'][hour(scheduled_departure) // 6 + 1], 'unknown')
        AS time_band,
    count(*) AS flights, count(*) FILTER (arrival_delay_min >= 15) AS delayed_flights,
    avg(arrival_delay_min) AS avg_arrival_delay, avg(departure_delay_min) AS avg_departure_delay,
    delayed_flights / count(*) AS delay_rate
FROM ${current_flights}
GROUP BY 1, 2
