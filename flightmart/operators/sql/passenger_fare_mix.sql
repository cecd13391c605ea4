-- Legs per fare class and total spend per passenger with at least one leg.
SELECT t.passenger_id, count(*) AS num_legs,
       count(*) FILTER (WHERE tf.fare_conditions = 'Economy') AS economy_legs,
       count(*) FILTER (WHERE tf.fare_conditions = 'Business') AS business_legs,
       count(*) FILTER (WHERE tf.fare_conditions = 'Comfort') AS comfort_legs,
       count(*) FILTER (WHERE tf.fare_conditions IS NULL OR tf.fare_conditions NOT IN ('Economy', 'Business', 'Comfort'))
           AS other_legs,
       sum(tf.amount) AS total_spend
FROM tickets t JOIN ticket_flights tf ON t.ticket_no = tf.ticket_no
GROUP BY 1
