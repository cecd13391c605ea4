-- Signed delays in seconds (microsecond fractions) for flights with all four times.
SELECT f.flight_no, f.departure_airport, f.arrival_airport,
       (CASE WHEN json_valid(d.city) THEN json_extract_string(d.city, '$.en') END) || '-' ||
       (CASE WHEN json_valid(a.city) THEN json_extract_string(a.city, '$.en') END) AS connection,
       (epoch_us(f.actual_departure) - epoch_us(f.scheduled_departure)) / 1e6 AS departure_delay_seconds,
       (epoch_us(f.actual_arrival) - epoch_us(f.scheduled_arrival)) / 1e6 AS arrival_delay_seconds
FROM flights f
LEFT JOIN airports_data d ON f.departure_airport = d.airport_code
LEFT JOIN airports_data a ON f.arrival_airport = a.airport_code
WHERE f.scheduled_departure IS NOT NULL AND f.scheduled_arrival IS NOT NULL
  AND f.actual_departure IS NOT NULL AND f.actual_arrival IS NOT NULL
