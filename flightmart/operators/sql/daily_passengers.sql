-- Legs on each day's departures per departure-airport name; NULL when no flight has a leg.
WITH names AS (
    SELECT airport_code,
           CASE WHEN json_valid(airport_name) THEN json_extract_string(airport_name, '$.en') END AS airport
    FROM airports_data
), legs AS (
    SELECT flight_id, count(*) AS legs FROM ticket_flights GROUP BY 1
)
SELECT CAST(f.scheduled_departure AS DATE) AS date, n.airport, CAST(sum(l.legs) AS BIGINT) AS num_of_passengers
FROM flights f
LEFT JOIN legs l ON f.flight_id = l.flight_id
LEFT JOIN names n ON f.departure_airport = n.airport_code
GROUP BY 1, 2
