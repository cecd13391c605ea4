-- Seats per listed model with its range; NULL when the model has no seats.
SELECT CASE WHEN json_valid(a.model) THEN json_extract_string(a.model, '$.en') END AS model, a.range,
       s.n AS seats_available
FROM aircrafts_data a
LEFT JOIN (SELECT aircraft_code, count(*) AS n FROM seats GROUP BY 1) s ON a.aircraft_code = s.aircraft_code
