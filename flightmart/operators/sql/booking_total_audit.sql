WITH legs AS (SELECT ticket_no, flight_id, max(amount)::DECIMAL(30, 6) AS amount FROM ticket_flights GROUP BY 1, 2),
b AS (SELECT book_ref, sum(amount)::DOUBLE AS legs_amount, count(*) AS n, count(*) - count(amount) AS unpriced
      FROM legs JOIN tickets USING (ticket_no) GROUP BY 1)
SELECT book_ref, total_amount, legs_amount, coalesce(n, 0) AS num_legs, coalesce(unpriced, 0) AS num_unpriced
FROM bookings LEFT JOIN b USING (book_ref)
WHERE (total_amount IS NULL) <> (legs_amount IS NULL) OR abs(round(total_amount - legs_amount, 6)) > 0.01
