WITH offered AS (
  SELECT flight_id, s.fare_conditions, count(*) AS seats FROM flights JOIN seats s USING (aircraft_code)
  WHERE lower(trim(status)) IN ('scheduled', 'on time', 'delayed') GROUP BY 1, 2),
sold AS (SELECT flight_id, lower(trim(fare_conditions)) AS fare, count(DISTINCT ticket_no) AS n FROM ticket_flights GROUP BY 1, 2)
SELECT o.flight_id, fare_conditions, seats, coalesce(n, 0) AS seats_sold, seats - coalesce(n, 0) AS seats_free
FROM offered o LEFT JOIN sold ON sold.flight_id = o.flight_id AND fare = lower(trim(fare_conditions))
