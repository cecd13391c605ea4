-- Directed code-pair edges with endpoint coordinates and flight counts.
WITH p AS (
    SELECT airport_code,
           regexp_matches(coordinates, '^\(\s*[+-]?[0-9]+(\.[0-9]+)?\s*,\s*[+-]?[0-9]+(\.[0-9]+)?\s*\)$') AS ok,
           CAST(trim(split_part(trim(coordinates, '() '), ',', 1)) AS VARCHAR) AS x,
           CAST(trim(split_part(trim(coordinates, '() '), ',', 2)) AS VARCHAR) AS y
    FROM airports_data
), pts AS (
    SELECT airport_code, CASE WHEN ok THEN CAST(x AS DOUBLE) END AS long, CASE WHEN ok THEN CAST(y AS DOUBLE) END AS lat
    FROM p
), e AS (
    SELECT departure_airport, arrival_airport, count(*) AS num_of_flights FROM flights GROUP BY 1, 2
)
SELECT e.departure_airport, e.arrival_airport, a.long AS from_long, a.lat AS from_lat, b.long AS to_long,
       b.lat AS to_lat, e.num_of_flights
FROM e LEFT JOIN pts a ON e.departure_airport = a.airport_code LEFT JOIN pts b ON e.arrival_airport = b.airport_code
