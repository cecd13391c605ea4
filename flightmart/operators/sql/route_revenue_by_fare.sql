-- Legs and revenue per connection and fare class as stored.
SELECT (CASE WHEN json_valid(dp.city) THEN json_extract_string(dp.city, '$.en') END) || '-' ||
       (CASE WHEN json_valid(ar.city) THEN json_extract_string(ar.city, '$.en') END) AS connection,
       tf.fare_conditions, count(*) AS num_legs, sum(tf.amount) AS revenue
FROM ticket_flights tf
LEFT JOIN flights f ON tf.flight_id = f.flight_id
LEFT JOIN airports_data dp ON f.departure_airport = dp.airport_code
LEFT JOIN airports_data ar ON f.arrival_airport = ar.airport_code
GROUP BY 1, 2
