-- Every state vector of every readable aircraft message.
WITH lists AS (
    SELECT msg_offset, json_extract(if(json_valid(value), value, NULL), '$.states[*]') AS states
    FROM aircraft_messages
), vectors AS (
    SELECT msg_offset, unnest(states) AS v, generate_subscripts(states, 1) AS place FROM lists
)
SELECT
    v ->> '$[0]' AS icao24,
    to_timestamp(trunc(TRY_CAST(regexp_extract(v ->> '$[3]', '^ *[+-]?[0-9.]+ *$') AS DOUBLE)))
        AS time_position,
    v ->> '$[1]' AS callsign,
    v ->> '$[2]' AS origin_country,
    TRY_CAST(regexp_extract(v ->> '$[5]', '^[ 0-9.eE+-]+$') AS DOUBLE) AS longitude,
    TRY_CAST(regexp_extract(v ->> '$[6]', '^[ 0-9.eE+-]+$') AS DOUBLE) AS latitude,
    TRY_CAST(regexp_extract(v ->> '$[7]', '^[ 0-9.eE+-]+$') AS DOUBLE) AS baro_altitude,
    CASE lower(trim(v ->> '$[8]')) WHEN 'true' THEN true WHEN 'false' THEN false END AS on_ground,
    TRY_CAST(regexp_extract(v ->> '$[9]', '^[ 0-9.eE+-]+$') AS DOUBLE) AS velocity,
    TRY_CAST(regexp_extract(v ->> '$[10]', '^[ 0-9.eE+-]+$') AS DOUBLE) AS true_track,
    TRY_CAST(regexp_extract(v ->> '$[13]', '^[ 0-9.eE+-]+$') AS DOUBLE) AS geo_altitude,
    msg_offset,
    place
FROM vectors
