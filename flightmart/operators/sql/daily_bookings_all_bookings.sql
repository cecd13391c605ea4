-- Rows of bookings left-joined to tickets, legs, flights and airports, per booking day (dd-MM-yyyy) and airport name.
SELECT strftime(CAST(b.book_date AS DATE), '%d-%m-%Y') AS date,
       CASE WHEN json_valid(a.airport_name) THEN json_extract_string(a.airport_name, '$.en') END AS airport,
       count(*) AS num_of_bookings
FROM bookings b
LEFT JOIN tickets t ON b.book_ref = t.book_ref
LEFT JOIN ticket_flights tf ON t.ticket_no = tf.ticket_no
LEFT JOIN flights f ON tf.flight_id = f.flight_id
LEFT JOIN airports_data a ON f.departure_airport = a.airport_code
GROUP BY 1, 2
