-- Flights with a plausible delay; implausible weather values are null.
SELECT * REPLACE (
    if(abs(temperature_c) <= 60, temperature_c, NULL) AS temperature_c,
    if(wind_speed_kt BETWEEN 0 AND 150, wind_speed_kt, NULL) AS wind_speed_kt,
    if(visibility_km BETWEEN 0 AND 100, visibility_km, NULL) AS visibility_km,
    if(precip_mm >= 0, precip_mm, NULL) AS precip_mm
)
FROM ${flights_with_weather}
WHERE arrival_delay_min BETWEEN -120 AND 2880
