-- Joined leg rows per booking day and departure-airport name; idle airports count 1 under a NULL day.
WITH names AS (
    SELECT airport_code,
           CASE WHEN json_valid(airport_name) THEN json_extract_string(airport_name, '$.en') END AS airport
    FROM airports_data
), sold AS (
    SELECT CAST(b.book_date AS DATE) AS date, f.departure_airport
    FROM bookings b
    JOIN tickets t ON b.book_ref = t.book_ref
    JOIN ticket_flights tf ON t.ticket_no = tf.ticket_no
    JOIN flights f ON tf.flight_id = f.flight_id
)
SELECT s.date, n.airport, count(*) AS num_of_bookings
FROM names n LEFT JOIN sold s ON s.departure_airport = n.airport_code
GROUP BY 1, 2
