-- Legs per departure day, legs of unknown flights under a NULL day.
WITH l AS (SELECT flight_id, count(*) AS legs FROM ticket_flights GROUP BY 1)
SELECT CAST(f.scheduled_departure AS DATE) AS date, CAST(sum(l.legs) AS BIGINT) AS num_of_passengers
FROM flights f FULL JOIN l ON f.flight_id = l.flight_id
GROUP BY 1
