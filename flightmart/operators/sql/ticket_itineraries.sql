-- Per ticket: legs, origin, destination and span, legs ordered by departure then flight id.
WITH l AS (
    SELECT DISTINCT tf.ticket_no, f.flight_id, f.scheduled_departure, f.scheduled_arrival, f.departure_airport,
           f.arrival_airport
    FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
    WHERE tf.ticket_no IN (SELECT ticket_no FROM tickets)
), o AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id) AS i,
           count(*) OVER (PARTITION BY ticket_no) AS n
    FROM l
)
SELECT a.ticket_no, a.n AS num_legs, a.departure_airport AS origin, z.arrival_airport AS destination,
       a.scheduled_departure AS first_departure, z.scheduled_arrival AS last_arrival,
       a.departure_airport = z.arrival_airport AS is_round_trip
FROM o a JOIN o z ON a.ticket_no = z.ticket_no AND a.i = 1 AND z.i = z.n
