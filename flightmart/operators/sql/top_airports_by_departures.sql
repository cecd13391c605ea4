-- The 15 busiest departure airports by English name.
SELECT CASE WHEN json_valid(a.airport_name) THEN json_extract_string(a.airport_name, '$.en') END AS airport,
       count(*) AS num_of_flights
FROM flights f LEFT JOIN airports_data a ON f.departure_airport = a.airport_code
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 15
