-- Distinct boarded tickets per flight.
SELECT flight_id, count(DISTINCT ticket_no) AS num_boarded FROM boarding_passes GROUP BY 1
