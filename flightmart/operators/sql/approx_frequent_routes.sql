-- Code pairs carrying at least 1% of the legs on known flights, with their exact leg counts.
WITH p AS (
    SELECT f.departure_airport, f.arrival_airport, count(*) AS approx_legs
    FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
    GROUP BY 1, 2
)
SELECT * FROM p WHERE approx_legs >= 0.01 * (SELECT sum(approx_legs) FROM p)
