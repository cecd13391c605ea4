-- Ticket legs per first failed validation check.
SELECT CASE
         WHEN ticket_no IS NULL OR ticket_no NOT IN (SELECT ticket_no FROM tickets WHERE ticket_no IS NOT NULL) THEN 'unknown_ticket'
         WHEN flight_id IS NULL OR flight_id NOT IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL) THEN 'unknown_flight'
         WHEN fare_conditions IS NULL OR fare_conditions NOT IN ('Economy', 'Business', 'Comfort') THEN 'bad_fare'
         WHEN amount IS NULL THEN 'missing_amount'
         ELSE 'valid' END AS reason,
       count(*) AS num_rows
FROM ticket_flights GROUP BY 1
