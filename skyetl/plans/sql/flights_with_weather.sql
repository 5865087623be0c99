-- Each flight beside its origin's weather of the day.
SELECT f.*, w.* EXCLUDE (seq_no)
FROM ${current_flights} f LEFT JOIN ${current_weather} w ON origin_airport = airport_code AND flight_date = date
