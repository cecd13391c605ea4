-- Bookings and their value per UTC hour of booking.
SELECT date_trunc('hour', book_date) AS window_start, date_trunc('hour', book_date) + INTERVAL 1 HOUR AS window_end,
       count(*) AS num_bookings, sum(total_amount) AS total_amount
FROM bookings WHERE book_date IS NOT NULL GROUP BY 1, 2
