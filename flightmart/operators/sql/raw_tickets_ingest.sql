-- Tickets per first failed validation check.
SELECT CASE
         WHEN b.book_ref IS NULL THEN 'unknown_booking'
         WHEN b.book_date IS NULL THEN 'booking_without_date'
         WHEN t.passenger_name IS NULL OR regexp_matches(t.passenger_name, '^\s*$') THEN 'missing_name'
         WHEN NOT coalesce(CASE WHEN json_valid(t.contact_data) AND json_type(t.contact_data) = 'OBJECT'
                   THEN list_contains(json_keys(t.contact_data), 'phone') OR list_contains(json_keys(t.contact_data), 'email')
                   END, false) THEN 'bad_contact'
         ELSE 'valid' END AS reason,
       count(*) AS num_rows
FROM tickets t LEFT JOIN bookings b ON t.book_ref = b.book_ref
GROUP BY 1
