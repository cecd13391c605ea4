-- Boarded passes per departure coordinates; NULL totals kept.
WITH bp AS (SELECT flight_id, count(*) AS boarded FROM boarding_passes GROUP BY 1),
pts AS (
    SELECT airport_code,
           CASE WHEN regexp_matches(coordinates, '^\(\s*[+-]?[0-9]+(\.[0-9]+)?\s*,\s*[+-]?[0-9]+(\.[0-9]+)?\s*\)$')
                THEN CAST(trim(split_part(trim(coordinates, '() '), ',', 1)) AS DOUBLE) END AS long,
           CASE WHEN regexp_matches(coordinates, '^\(\s*[+-]?[0-9]+(\.[0-9]+)?\s*,\s*[+-]?[0-9]+(\.[0-9]+)?\s*\)$')
                THEN CAST(trim(split_part(trim(coordinates, '() '), ',', 2)) AS DOUBLE) END AS lat
    FROM airports_data
)
SELECT p.long, p.lat, CAST(sum(bp.boarded) AS BIGINT) AS num_of_passengers
FROM flights f LEFT JOIN bp ON f.flight_id = bp.flight_id LEFT JOIN pts p ON f.departure_airport = p.airport_code
GROUP BY 1, 2
