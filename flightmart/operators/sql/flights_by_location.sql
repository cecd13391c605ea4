-- Departures per departure coordinates.
WITH pts AS (
    SELECT airport_code,
           CASE WHEN regexp_matches(coordinates, '^\(\s*[+-]?[0-9]+(\.[0-9]+)?\s*,\s*[+-]?[0-9]+(\.[0-9]+)?\s*\)$')
                THEN CAST(trim(split_part(trim(coordinates, '() '), ',', 1)) AS DOUBLE) END AS long,
           CASE WHEN regexp_matches(coordinates, '^\(\s*[+-]?[0-9]+(\.[0-9]+)?\s*,\s*[+-]?[0-9]+(\.[0-9]+)?\s*\)$')
                THEN CAST(trim(split_part(trim(coordinates, '() '), ',', 2)) AS DOUBLE) END AS lat
    FROM airports_data
)
SELECT p.long, p.lat, count(*) AS num_of_flights
FROM flights f LEFT JOIN pts p ON f.departure_airport = p.airport_code
GROUP BY 1, 2
