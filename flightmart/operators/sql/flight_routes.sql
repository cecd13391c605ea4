-- Every flight with its directed English city-pair label.
SELECT f.flight_id,
       (CASE WHEN json_valid(d.city) THEN json_extract_string(d.city, '$.en') END) || '-' ||
       (CASE WHEN json_valid(a.city) THEN json_extract_string(a.city, '$.en') END) AS connection,
       f.aircraft_code
FROM flights f
LEFT JOIN airports_data d ON f.departure_airport = d.airport_code
LEFT JOIN airports_data a ON f.arrival_airport = a.airport_code
