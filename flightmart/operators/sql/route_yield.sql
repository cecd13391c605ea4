WITH point AS (
  SELECT airport_code, regexp_extract(coordinates, '^\(\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*,\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*\)$', ['x', 'y']) AS c FROM airports_data),
place AS (SELECT airport_code, radians(c.x::DOUBLE) AS x, radians(c.y::DOUBLE) AS y FROM point WHERE c.x <> ''),
legs AS (SELECT flight_id, count(*) AS n, sum(amount) AS amount
         FROM (SELECT ticket_no, flight_id, max(amount) AS amount FROM ticket_flights GROUP BY 1, 2) GROUP BY 1),
cap AS (SELECT aircraft_code, count(*) AS n FROM seats GROUP BY 1),
r AS (SELECT departure_airport, arrival_airport, coalesce(sum(cap.n), 0)::BIGINT AS seats, coalesce(sum(legs.n), 0)::BIGINT AS legs,
             coalesce(sum(amount), 0) AS revenue
      FROM flights LEFT JOIN legs USING (flight_id) LEFT JOIN cap USING (aircraft_code) WHERE lower(trim(status)) <> 'cancelled' GROUP BY 1, 2),
d AS (SELECT r.*, CASE WHEN a.x IS NOT NULL AND b.x IS NOT NULL
                        THEN 6371 * acos(least(greatest(sin(a.y) * sin(b.y) + cos(a.y) * cos(b.y) * cos(a.x - b.x), -1), 1)) END AS distance_km
      FROM r LEFT JOIN place a ON a.airport_code = departure_airport LEFT JOIN place b ON b.airport_code = arrival_airport)
SELECT departure_airport, arrival_airport, distance_km, seats, legs, revenue, revenue / nullif(seats * distance_km, 0) AS revenue_per_seat_km,
       revenue / nullif(legs * distance_km, 0) AS revenue_per_passenger_km
FROM d
