-- Events of both topics by outcome.
SELECT 'aircraft' AS topic,
    CASE
        WHEN json_type(if(json_valid(value), value, 'null')) <> 'OBJECT' THEN 'unreadable'
        WHEN place IS NULL THEN 'no_states'
        WHEN icao24 IS NULL THEN 'no_icao24'
        WHEN time_position IS NULL THEN 'no_time'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS events
FROM aircraft_messages LEFT JOIN ${state_vectors} vectors USING (msg_offset)
GROUP BY 2
UNION ALL
SELECT 'weather',
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN lat IS NULL THEN 'no_lat'
        WHEN lon IS NULL THEN 'no_lon'
        WHEN dt IS NULL THEN 'no_time'
        ELSE 'accepted'
    END,
    count(*)
FROM ${weather_events}
GROUP BY 2
