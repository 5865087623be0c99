-- Messages, accepted events and bytes per topic and minute.
WITH counted AS (
    SELECT 'aircraft' AS topic, any_value(received_at) AS received_at, any_value(strlen(value)) AS size,
        count(*) FILTER (icao24 IS NOT NULL AND time_position IS NOT NULL) AS kept
    FROM aircraft_messages LEFT JOIN ${state_vectors} vectors USING (msg_offset)
    GROUP BY msg_offset
    UNION ALL
    SELECT 'weather', received_at, strlen(value), (lat IS NOT NULL AND lon IS NOT NULL AND dt IS NOT NULL)::INTEGER
    FROM weather_messages JOIN ${weather_events} reports USING (msg_offset)
)
SELECT topic, to_timestamp(floor(epoch(received_at) / 60) * 60) AS minute_start, count(*) AS messages,
    sum(kept)::BIGINT AS events, count(*) FILTER (kept = 0) AS empty_messages,
    coalesce(sum(size), 0)::BIGINT AS payload_bytes
FROM counted
GROUP BY 1, 2
