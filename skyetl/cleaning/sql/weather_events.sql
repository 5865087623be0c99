-- Every weather message with its fields; a field of the wrong JSON type is null.
SELECT
    if(json_type(doc, '$.coord.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        TRY_CAST(doc ->> '$.coord.lat' AS FLOAT), NULL) AS lat,
    if(json_type(doc, '$.coord.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        TRY_CAST(doc ->> '$.coord.lon' AS FLOAT), NULL) AS lon,
    to_timestamp(if(json_type(doc, '$.dt') IN ('BIGINT', 'UBIGINT'),
        TRY_CAST(doc ->> '$.dt' AS BIGINT), NULL)) AS dt,
    if(json_type(doc, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        TRY_CAST(doc ->> '$.main.temp' AS FLOAT), NULL) AS "temp",
    if(json_type(doc, '$.main.humidity') IN ('BIGINT', 'UBIGINT'),
        TRY_CAST(doc ->> '$.main.humidity' AS INTEGER), NULL) AS humidity,
    if(json_type(doc, '$.clouds.all') IN ('BIGINT', 'UBIGINT'),
        TRY_CAST(doc ->> '$.clouds.all' AS INTEGER), NULL) AS clouds,
    if(json_type(doc, '$.visibility') IN ('BIGINT', 'UBIGINT'),
        TRY_CAST(doc ->> '$.visibility' AS INTEGER), NULL) AS visibility,
    if(json_type(doc, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        TRY_CAST(doc ->> '$.wind.speed' AS FLOAT), NULL) AS wind_speed,
    if(json_type(doc, '$.wind.deg') IN ('BIGINT', 'UBIGINT'),
        TRY_CAST(doc ->> '$.wind.deg' AS INTEGER), NULL) AS wind_deg,
    if(json_type(doc, '$.wind.gust') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        TRY_CAST(doc ->> '$.wind.gust' AS FLOAT), NULL) AS wind_gust,
    if(json_type(doc, '$.rain.1h') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        TRY_CAST(doc ->> '$.rain.1h' AS FLOAT), NULL) AS rain_1h,
    if(json_type(doc, '$.snow.1h') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        TRY_CAST(doc ->> '$.snow.1h' AS FLOAT), NULL) AS snow_1h,
    if(json_type(doc, '$.weather[0].main') = 'VARCHAR',
        doc ->> '$.weather[0].main', NULL) AS weather_main,
    if(json_type(doc, '$.weather[0].description') = 'VARCHAR',
        doc ->> '$.weather[0].description', NULL) AS weather_description,
    coalesce(json_type(doc) = 'OBJECT', false) AS readable,
    msg_offset
FROM (SELECT msg_offset, if(json_valid(value), value, NULL) AS doc FROM weather_messages)
