-- The newest report of each place.
SELECT * FROM ${weather_stream_ingest} QUALIFY dt = max(dt) OVER (PARTITION BY lat, lon)
