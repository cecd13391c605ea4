WITH held AS (
  SELECT passenger_id, flight_id, count(DISTINCT ticket_no) AS num_tickets, any_value(scheduled_departure) AS s, any_value(scheduled_arrival) AS e
  FROM ticket_flights JOIN tickets USING (ticket_no) JOIN flights USING (flight_id) WHERE lower(trim(status)) <> 'cancelled' GROUP BY 1, 2),
meet AS (
  SELECT a.passenger_id, a.flight_id, count(*) AS n FROM held a JOIN held b
    ON a.passenger_id = b.passenger_id AND a.flight_id <> b.flight_id AND a.s < b.e AND b.s < a.e AND a.s < a.e AND b.s < b.e GROUP BY 1, 2)
SELECT passenger_id, flight_id, num_tickets, coalesce(n, 0) AS num_overlapping
FROM held LEFT JOIN meet USING (passenger_id, flight_id) WHERE num_tickets > 1 OR n > 0
