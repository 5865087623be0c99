-- The key and the flights of every row that the serving store holds.
SELECT 'fact_flight_delays' AS table_name, json_array(airport, carrier, year, month)::VARCHAR AS key, total_flights AS flights
FROM ${fact_flight_delays}
UNION ALL SELECT 'dim_airports', airport_code, NULL FROM ${dim_airports}
UNION ALL SELECT 'dim_airlines', carrier_code, NULL FROM ${dim_airlines}
UNION ALL SELECT 'agg_airport_performance', airport, total_flights FROM ${agg_airport_performance}
UNION ALL SELECT 'agg_airline_performance', carrier, total_flights FROM ${agg_airline_performance}
UNION ALL SELECT 'agg_monthly_trends', year || '-' || month, total_flights FROM ${agg_monthly_trends}
UNION ALL SELECT 'agg_delay_causes', delay_cause, NULL FROM ${agg_delay_causes}
UNION ALL SELECT 'agg_route_analysis', json_array(origin_airport, dest_airport, airline)::VARCHAR, total_flights
FROM ${agg_route_analysis}
UNION ALL SELECT 'fact_flight_samples', flight_date || flight_id, NULL FROM ${fact_flight_samples}
UNION ALL SELECT 'live_airport_kpi', epoch(window_start) || airport_code, movements FROM ${live_airport_kpi}
