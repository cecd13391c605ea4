-- Ratio of summed legs to summed seats (listed models only) per day and departure airport.
WITH names AS (
    SELECT airport_code,
           CASE WHEN json_valid(airport_name) THEN json_extract_string(airport_name, '$.en') END AS airport
    FROM airports_data
), legs AS (
    SELECT flight_id, count(*) AS legs FROM ticket_flights GROUP BY 1
), cap AS (
    SELECT aircraft_code, count(*) AS seats FROM seats
    WHERE aircraft_code IN (SELECT aircraft_code FROM aircrafts_data) GROUP BY 1
)
SELECT CAST(f.scheduled_departure AS DATE) AS date, n.airport,
       CASE WHEN sum(c.seats) > 0 THEN sum(l.legs) / sum(c.seats) * 100 END AS avg_occupancy_percent
FROM flights f
LEFT JOIN legs l ON f.flight_id = l.flight_id
LEFT JOIN cap c ON f.aircraft_code = c.aircraft_code
LEFT JOIN names n ON f.departure_airport = n.airport_code
GROUP BY 1, 2
