-- Consecutive legs of a ticket meeting at an airport within 24 hours.
WITH l AS (
    SELECT DISTINCT tf.ticket_no, f.flight_id, f.scheduled_departure, f.scheduled_arrival, f.departure_airport,
           f.arrival_airport
    FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
), o AS (
    SELECT *, lag(arrival_airport) OVER w AS prev_airport, lag(scheduled_arrival) OVER w AS prev_arrival
    FROM l WINDOW w AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id)
)
SELECT departure_airport AS airport_code, count(*) AS num_transfers
FROM o
WHERE departure_airport = prev_airport
  AND epoch_us(scheduled_departure) - epoch_us(prev_arrival) > 0
  AND epoch_us(scheduled_departure) - epoch_us(prev_arrival) <= 86400000000
GROUP BY 1
