-- The 15 departure airports with the most boarded passes.
WITH bp AS (SELECT flight_id, count(*) AS boarded FROM boarding_passes GROUP BY 1),
r AS (
    SELECT CASE WHEN json_valid(a.airport_name) THEN json_extract_string(a.airport_name, '$.en') END AS airport,
           CAST(sum(bp.boarded) AS BIGINT) AS num_of_passengers
    FROM flights f LEFT JOIN bp ON f.flight_id = bp.flight_id
    LEFT JOIN airports_data a ON f.departure_airport = a.airport_code
    GROUP BY 1
)
SELECT * FROM r WHERE num_of_passengers IS NOT NULL ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 15
