-- Flights selling more distinct tickets than their aircraft's seats.
WITH sold AS (SELECT flight_id, count(DISTINCT ticket_no) AS legs_sold FROM ticket_flights GROUP BY 1),
cap AS (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY 1)
SELECT f.flight_id, f.flight_no, f.aircraft_code, s.legs_sold, c.seats, s.legs_sold - c.seats AS excess
FROM flights f JOIN sold s ON f.flight_id = s.flight_id JOIN cap c ON f.aircraft_code = c.aircraft_code
WHERE c.seats > 0 AND s.legs_sold > c.seats
