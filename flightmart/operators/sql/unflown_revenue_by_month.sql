WITH legs AS (SELECT ticket_no, flight_id, max(amount)::DECIMAL(30, 6) AS amount FROM ticket_flights GROUP BY 1, 2),
l AS (SELECT amount, date_trunc('month', book_date)::DATE AS s, date_trunc('month', scheduled_departure)::DATE AS e
      FROM legs JOIN tickets USING (ticket_no) JOIN bookings USING (book_ref) JOIN flights USING (flight_id)
      WHERE amount IS NOT NULL AND book_date IS NOT NULL),
span AS (SELECT least(min(s), min(e)) AS a, greatest(max(s), max(e)) AS b FROM l),
m AS (SELECT unnest(generate_series(a::TIMESTAMP, b::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM span)
SELECT month, coalesce((SELECT sum(amount) FROM l WHERE s = month), 0)::DOUBLE AS sold,
       coalesce((SELECT sum(amount) FROM l WHERE e = month), 0)::DOUBLE AS earned,
       (coalesce((SELECT sum(amount) FROM l WHERE s <= month), 0) - coalesce((SELECT sum(amount) FROM l WHERE e <= month), 0))::DOUBLE AS unflown_balance
FROM m
