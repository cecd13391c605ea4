-- Defect counts per table and check; every check present, 0 when none.
WITH ap AS (SELECT DISTINCT airport_code FROM airports_data),
ac AS (SELECT DISTINCT aircraft_code FROM aircrafts_data),
checks AS (
    SELECT 'flights' AS table_name, 'unknown_departure_airport' AS check,
           count(*) FILTER (WHERE departure_airport IS NULL OR departure_airport NOT IN (SELECT airport_code FROM ap)) AS num_rows FROM flights
    UNION ALL SELECT 'flights', 'unknown_arrival_airport',
           count(*) FILTER (WHERE arrival_airport IS NULL OR arrival_airport NOT IN (SELECT airport_code FROM ap)) FROM flights
    UNION ALL SELECT 'flights', 'unknown_aircraft',
           count(*) FILTER (WHERE aircraft_code IS NOT NULL AND aircraft_code NOT IN (SELECT aircraft_code FROM ac)) FROM flights
    UNION ALL SELECT 'flights', 'null_aircraft', count(*) FILTER (WHERE aircraft_code IS NULL) FROM flights
    UNION ALL SELECT 'tickets', 'unknown_booking',
           count(*) FILTER (WHERE book_ref IS NULL OR book_ref NOT IN (SELECT book_ref FROM bookings WHERE book_ref IS NOT NULL)) FROM tickets
    UNION ALL SELECT 'tickets', 'no_legs',
           count(*) FILTER (WHERE ticket_no IS NULL OR ticket_no NOT IN (SELECT ticket_no FROM ticket_flights WHERE ticket_no IS NOT NULL)) FROM tickets
    UNION ALL SELECT 'bookings', 'no_tickets',
           count(*) FILTER (WHERE book_ref IS NULL OR book_ref NOT IN (SELECT book_ref FROM tickets WHERE book_ref IS NOT NULL)) FROM bookings
    UNION ALL SELECT 'bookings', 'null_book_date', count(*) FILTER (WHERE book_date IS NULL) FROM bookings
    UNION ALL SELECT 'ticket_flights', 'unknown_flight',
           count(*) FILTER (WHERE flight_id IS NULL OR flight_id NOT IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL)) FROM ticket_flights
    UNION ALL SELECT 'ticket_flights', 'unknown_ticket',
           count(*) FILTER (WHERE ticket_no IS NULL OR ticket_no NOT IN (SELECT ticket_no FROM tickets WHERE ticket_no IS NOT NULL)) FROM ticket_flights
    UNION ALL SELECT 'ticket_flights', 'null_fare', count(*) FILTER (WHERE fare_conditions IS NULL) FROM ticket_flights
    UNION ALL SELECT 'ticket_flights', 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM ticket_flights
    UNION ALL SELECT 'ticket_flights', 'repeated_rows',
           (SELECT count(*) FROM ticket_flights) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_flights))
    UNION ALL SELECT 'boarding_passes', 'unknown_leg',
           (SELECT count(*) FROM boarding_passes b WHERE NOT EXISTS (
               SELECT 1 FROM ticket_flights l WHERE l.ticket_no = b.ticket_no AND l.flight_id = b.flight_id))
    UNION ALL SELECT 'boarding_passes', 'repeated_rows',
           (SELECT count(*) FROM boarding_passes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM boarding_passes))
    UNION ALL SELECT 'airports_data', 'no_english_name',
           count(*) FILTER (WHERE (CASE WHEN json_valid(airport_name) THEN json_extract_string(airport_name, '$.en') END) IS NULL)
           FROM airports_data
    UNION ALL SELECT 'airports_data', 'bad_coordinates',
           count(*) FILTER (WHERE coordinates IS NULL OR NOT regexp_matches(coordinates,
               '^\(\s*[+-]?[0-9]+(\.[0-9]+)?\s*,\s*[+-]?[0-9]+(\.[0-9]+)?\s*\)$')) FROM airports_data
)
SELECT table_name, "check", CAST(num_rows AS BIGINT) AS num_rows FROM checks
