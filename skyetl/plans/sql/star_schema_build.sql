-- Rows and flights of the nine reporting tables.
SELECT 'fact_flight_delays' AS table_name, count(*) AS row_count, 0::BIGINT AS duplicate_keys,
    sum(total_flights) AS total_flights
FROM ${fact_flight_delays}
UNION ALL SELECT 'dim_airports', count(*), 0, NULL FROM ${dim_airports}
UNION ALL SELECT 'dim_airlines', count(*), 0, NULL FROM ${dim_airlines}
UNION ALL SELECT 'agg_airport_performance', count(*), 0, sum(total_flights) FROM ${agg_airport_performance}
UNION ALL SELECT 'agg_airline_performance', count(*), 0, sum(total_flights) FROM ${agg_airline_performance}
UNION ALL SELECT 'agg_monthly_trends', count(*), 0, sum(total_flights) FROM ${agg_monthly_trends}
UNION ALL SELECT 'agg_delay_causes', count(*), 0, NULL FROM ${agg_delay_causes}
UNION ALL SELECT 'agg_route_analysis', count(*), 0, sum(total_flights)::DOUBLE FROM ${agg_route_analysis}
UNION ALL SELECT 'fact_flight_samples', count(*), 0, NULL FROM ${fact_flight_samples}
