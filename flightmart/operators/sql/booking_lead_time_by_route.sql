-- Days from booking to scheduled departure of each sold leg, per connection.
WITH l AS (
    SELECT (CASE WHEN json_valid(dp.city) THEN json_extract_string(dp.city, '$.en') END) || '-' ||
           (CASE WHEN json_valid(ar.city) THEN json_extract_string(ar.city, '$.en') END) AS connection,
           epoch_us(f.scheduled_departure) - epoch_us(b.book_date) AS lead_us
    FROM ticket_flights tf
    JOIN tickets t ON tf.ticket_no = t.ticket_no
    JOIN bookings b ON t.book_ref = b.book_ref
    JOIN flights f ON tf.flight_id = f.flight_id
    LEFT JOIN airports_data dp ON f.departure_airport = dp.airport_code
    LEFT JOIN airports_data ar ON f.arrival_airport = ar.airport_code
    WHERE b.book_date IS NOT NULL
)
SELECT connection, count(*) AS num_legs, sum(lead_us) / count(*) / 86400000000.0 AS avg_lead_days,
       min(lead_us) / 86400000000.0 AS min_lead_days, max(lead_us) / 86400000000.0 AS max_lead_days
FROM l GROUP BY 1
