-- Distinct sold legs on flown flights, how many boarded, and the no-show share per connection.
WITH sold AS (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights),
bp AS (SELECT DISTINCT ticket_no, flight_id FROM boarding_passes),
l AS (
    SELECT (CASE WHEN json_valid(dp.city) THEN json_extract_string(dp.city, '$.en') END) || '-' ||
           (CASE WHEN json_valid(ar.city) THEN json_extract_string(ar.city, '$.en') END) AS connection,
           bp.ticket_no IS NOT NULL AS boarded
    FROM sold s
    JOIN flights f ON s.flight_id = f.flight_id AND f.status IN ('Departed', 'Arrived')
    LEFT JOIN bp ON s.ticket_no = bp.ticket_no AND s.flight_id = bp.flight_id
    LEFT JOIN airports_data dp ON f.departure_airport = dp.airport_code
    LEFT JOIN airports_data ar ON f.arrival_airport = ar.airport_code
)
SELECT connection, count(*) AS sold_legs, count(*) FILTER (WHERE boarded) AS boarded_legs,
       1 - count(*) FILTER (WHERE boarded) / count(*) AS no_show_rate
FROM l GROUP BY 1
