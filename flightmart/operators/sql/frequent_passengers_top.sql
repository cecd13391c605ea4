-- The 15 passengers with the most distinct legs.
WITH per_ticket AS (
    SELECT ticket_no, count(*) AS n FROM (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights) GROUP BY 1
)
SELECT t.passenger_id, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS num_legs, count(*) AS num_tickets
FROM tickets t LEFT JOIN per_ticket p ON t.ticket_no = p.ticket_no
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 15
