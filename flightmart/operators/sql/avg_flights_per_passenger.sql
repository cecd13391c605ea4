-- Mean legs per passenger in each departure year.
WITH p AS (
    SELECT t.passenger_id, CAST(year(f.scheduled_departure) AS INTEGER) AS year, count(*) AS n
    FROM tickets t
    LEFT JOIN ticket_flights tf ON t.ticket_no = tf.ticket_no
    LEFT JOIN flights f ON tf.flight_id = f.flight_id
    GROUP BY 1, 2
)
SELECT year, avg(n) AS avg_flights FROM p GROUP BY 1
