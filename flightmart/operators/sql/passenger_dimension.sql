WITH t AS (
  SELECT passenger_id, ticket_no, book_date, coalesce(epoch_us(book_date), -9000000000000000000) AS age,
         upper(nullif(trim(regexp_replace(passenger_name, ' +', ' ', 'g')), '')) AS name,
         CASE WHEN json_valid(contact_data) AND json_type(contact_data, '$.phone') = 'VARCHAR' THEN contact_data ->> '$.phone' END AS phone,
         CASE WHEN json_valid(contact_data) AND json_type(contact_data, '$.email') = 'VARCHAR' THEN contact_data ->> '$.email' END AS email
  FROM tickets LEFT JOIN bookings USING (book_ref))
SELECT passenger_id, last(name ORDER BY age, ticket_no) FILTER (name IS NOT NULL) AS passenger_name,
       last(phone ORDER BY age, ticket_no) FILTER (phone IS NOT NULL) AS phone, last(email ORDER BY age, ticket_no) FILTER (email IS NOT NULL) AS email,
       count(*) AS num_tickets, min(book_date) AS first_booking, max(book_date) AS last_booking
FROM t GROUP BY passenger_id
