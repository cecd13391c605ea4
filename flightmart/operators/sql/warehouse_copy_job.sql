-- Rows of each source table, which the warehouse copy must hold.
SELECT 'airports_data' AS table_name, count(*) AS rows_copied FROM airports_data
UNION ALL SELECT 'aircrafts_data' AS table_name, count(*) AS rows_copied FROM aircrafts_data
UNION ALL SELECT 'seats' AS table_name, count(*) AS rows_copied FROM seats
UNION ALL SELECT 'flights' AS table_name, count(*) AS rows_copied FROM flights
UNION ALL SELECT 'bookings' AS table_name, count(*) AS rows_copied FROM bookings
UNION ALL SELECT 'tickets' AS table_name, count(*) AS rows_copied FROM tickets
UNION ALL SELECT 'ticket_flights' AS table_name, count(*) AS rows_copied FROM ticket_flights
UNION ALL SELECT 'boarding_passes' AS table_name, count(*) AS rows_copied FROM boarding_passes
