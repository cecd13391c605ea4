-- Scheduled departures per UTC day and English departure-airport name.
WITH names AS (
    SELECT airport_code,
           CASE WHEN json_valid(airport_name) THEN json_extract_string(airport_name, '$.en') END AS airport
    FROM airports_data
)
SELECT CAST(f.scheduled_departure AS DATE) AS date, n.airport, count(*) AS num_of_flights
FROM flights f LEFT JOIN names n ON f.departure_airport = n.airport_code
GROUP BY 1, 2
