-- Seats are numbered along each route; a passenger takes the seat behind the one before, or the first seat after departure if that is further on.
WITH sold AS (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights),
f AS (SELECT *, lower(trim(status)) = 'cancelled' AS gone FROM flights),
seat AS (
  SELECT f.flight_id, departure_airport, arrival_airport, scheduled_departure,
         row_number() OVER (PARTITION BY departure_airport, arrival_airport ORDER BY scheduled_departure, f.flight_id) AS place
  FROM f JOIN (SELECT aircraft_code, count(*) AS n FROM seats GROUP BY 1) c USING (aircraft_code)
  LEFT JOIN (SELECT flight_id, count(*) AS n FROM sold GROUP BY 1) s ON s.flight_id = f.flight_id,
  LATERAL (SELECT unnest(range(greatest(c.n - coalesce(s.n, 0), 0)))) WHERE NOT gone),
waiting AS (
  SELECT ticket_no, flight_id, departure_airport, arrival_airport, scheduled_departure,
         row_number() OVER (PARTITION BY departure_airport, arrival_airport ORDER BY scheduled_departure, flight_id, ticket_no) AS nth
  FROM sold JOIN f USING (flight_id) WHERE gone),
earliest AS (
  SELECT w.*, 1 + (SELECT count(*) FROM seat s WHERE s.departure_airport = w.departure_airport AND s.arrival_airport = w.arrival_airport
                   AND s.scheduled_departure <= w.scheduled_departure) AS first_place FROM waiting w),
seated AS (
  SELECT *, nth + max(first_place - nth) OVER (PARTITION BY departure_airport, arrival_airport ORDER BY nth) AS place FROM earliest)
SELECT w.ticket_no, w.flight_id, s.flight_id AS new_flight_id, epoch(s.scheduled_departure - w.scheduled_departure) / 3600.0 AS wait_hours
FROM seated w LEFT JOIN seat s USING (departure_airport, arrival_airport, place)
