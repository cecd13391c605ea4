-- Legs per day (dd-MM-yyyy) and departure airport, driven from the airport list.
WITH legs AS (
    SELECT flight_id, count(*) AS legs FROM ticket_flights GROUP BY 1
), per AS (
    SELECT CASE WHEN json_valid(a.airport_name) THEN json_extract_string(a.airport_name, '$.en') END AS airport,
           CAST(f.scheduled_departure AS DATE) AS d, l.legs
    FROM airports_data a
    LEFT JOIN flights f ON f.departure_airport = a.airport_code
    LEFT JOIN legs l ON f.flight_id = l.flight_id
)
SELECT strftime(d, '%d-%m-%Y') AS date, airport, CAST(sum(legs) AS BIGINT) AS num_of_passengers
FROM per GROUP BY d, airport
