WITH f AS (SELECT * FROM flights JOIN aircraft_assignments USING (flight_id) WHERE actual_departure IS NOT NULL AND tail_number IS NOT NULL),
t AS (SELECT *, lag(arrival_airport) OVER w AS came_to, lag(scheduled_arrival) OVER w AS due, lag(actual_arrival) OVER w AS landed
      FROM f WINDOW w AS (PARTITION BY tail_number ORDER BY scheduled_departure, flight_id)),
d AS (SELECT least(greatest(floor(epoch(scheduled_departure - due) / 3600), 0), 24)::INT AS ground_hours,
             floor(epoch(landed)) - floor(epoch(due)) AS x, floor(epoch(actual_departure)) - floor(epoch(scheduled_departure)) AS y
      FROM t WHERE came_to = departure_airport AND landed IS NOT NULL)
SELECT ground_hours, count(*) AS num_turns, avg(x) / 60 AS avg_arrival_delay_minutes, avg(y) / 60 AS avg_departure_delay_minutes,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS carryover
FROM d GROUP BY ground_hours
