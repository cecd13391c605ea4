WITH l AS (SELECT *, lower(trim(status)) = 'cancelled' AS gone FROM (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights) JOIN flights USING (flight_id)),
t AS (SELECT *, lag(arrival_airport) OVER w AS came_to, lag(scheduled_arrival) OVER w AS due, lag(actual_arrival) OVER w AS landed, lag(gone) OVER w AS gone_before
      FROM l WINDOW w AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id))
SELECT departure_airport AS airport_code, count(*) AS num_transfers, count(*) FILTER (gone OR gone_before) AS num_cancelled,
       count(*) FILTER (NOT (gone OR gone_before) AND landed > actual_departure) AS num_missed,
       count(*) FILTER (gone OR gone_before OR landed > actual_departure) / count(*) AS broken_share
FROM t WHERE departure_airport = came_to AND scheduled_departure > due AND scheduled_departure <= due + INTERVAL 24 HOUR
GROUP BY 1
