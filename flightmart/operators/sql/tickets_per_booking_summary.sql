-- Statistics of tickets per booking, a ticketless booking counting 1.
WITH n AS (
    SELECT b.book_ref, count(*) AS n FROM bookings b LEFT JOIN tickets t ON b.book_ref = t.book_ref GROUP BY 1
)
SELECT count(*) AS count, avg(n) AS mean, stddev_samp(n) AS stddev, min(n) AS min, max(n) AS max FROM n
