-- Flights per aircraft code, labelled with the English model name.
SELECT CASE WHEN json_valid(a.model) THEN json_extract_string(a.model, '$.en') END AS model, c.n AS num_of_flights
FROM (SELECT aircraft_code, count(*) AS n FROM flights GROUP BY 1) c
LEFT JOIN aircrafts_data a ON c.aircraft_code = a.aircraft_code
