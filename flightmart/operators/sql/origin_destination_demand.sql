WITH legs AS (SELECT ticket_no, flight_id, max(amount) AS amount FROM ticket_flights GROUP BY 1, 2),
l AS (SELECT *, lag(arrival_airport) OVER w AS came_to, lag(scheduled_arrival) OVER w AS landed
      FROM legs JOIN flights USING (flight_id) WINDOW w AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id)),
t AS (SELECT *, sum(CASE WHEN came_to = departure_airport AND scheduled_departure > landed
                          AND scheduled_departure <= landed + INTERVAL 24 HOUR THEN 0 ELSE 1 END)
                OVER (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id) AS trip FROM l),
trips AS (SELECT ticket_no, trip, first(departure_airport ORDER BY scheduled_departure, flight_id) AS origin,
                 last(arrival_airport ORDER BY scheduled_departure, flight_id) AS destination, count(*) AS n, sum(amount) AS revenue
          FROM t GROUP BY 1, 2)
SELECT origin, destination, count(*) AS num_trips, count(*) FILTER (n = 1) AS nonstop_trips, sum(revenue) AS revenue FROM trips GROUP BY 1, 2
