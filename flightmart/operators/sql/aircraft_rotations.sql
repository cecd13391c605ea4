WITH f AS (SELECT * FROM flights JOIN aircraft_assignments USING (flight_id) WHERE actual_departure IS NOT NULL AND tail_number IS NOT NULL),
t AS (SELECT *, lag(flight_id) OVER w AS previous_flight_id, lag(arrival_airport) OVER w AS came_to, lag(scheduled_arrival) OVER w AS due,
             lag(actual_arrival) OVER w AS landed FROM f WINDOW w AS (PARTITION BY tail_number ORDER BY scheduled_departure, flight_id))
SELECT flight_id, tail_number, previous_flight_id, departure_airport AS airport, departure_airport = came_to AS is_connected,
       (floor(epoch(scheduled_departure)) - floor(epoch(due))) / 60 AS ground_minutes,
       (floor(epoch(landed)) - floor(epoch(due))) / 60 AS arrival_delay_minutes,
       (floor(epoch(actual_departure)) - floor(epoch(scheduled_departure))) / 60 AS departure_delay_minutes
FROM t WHERE previous_flight_id IS NOT NULL
