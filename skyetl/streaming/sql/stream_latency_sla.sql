-- Lag and disorder per topic and hour of arrival.
WITH stamped AS (
    SELECT 'aircraft' AS topic, *, json_extract(if(json_valid(value), value, NULL), '$.time') AS stamp
    FROM aircraft_messages
    UNION ALL
    SELECT 'weather', *, json_extract(if(json_valid(value), value, NULL), '$.dt') FROM weather_messages
), timed AS (
    SELECT topic, received_at, TRY_CAST(stamp AS BIGINT) AS event_time,
        (epoch_us(received_at) - event_time * 1000000) / 1000000 AS lag_seconds,
        max(event_time) OVER (PARTITION BY topic ORDER BY msg_offset) - event_time AS behind
    FROM stamped
    WHERE json_type(stamp) IN ('BIGINT', 'UBIGINT')
)
SELECT topic, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS messages,
    avg(lag_seconds) AS avg_lag_seconds, max(lag_seconds) AS max_lag_seconds,
    count(*) FILTER (lag_seconds > 600) AS over_goal, count(*) FILTER (behind > 600) AS out_of_order
FROM timed
GROUP BY 1, 2
