-- Joined leg rows per passenger and UTC departure year.
SELECT t.passenger_id, CAST(year(f.scheduled_departure) AS INTEGER) AS year, count(*) AS num_of_flights
FROM tickets t
LEFT JOIN ticket_flights tf ON t.ticket_no = tf.ticket_no
LEFT JOIN flights f ON tf.flight_id = f.flight_id
GROUP BY 1, 2
