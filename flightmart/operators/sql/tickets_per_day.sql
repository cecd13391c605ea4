-- Tickets per booking day; unknown bookings under a NULL day.
SELECT CAST(b.book_date AS DATE) AS date, count(*) AS num_of_tickets
FROM tickets t LEFT JOIN bookings b ON t.book_ref = b.book_ref GROUP BY 1
