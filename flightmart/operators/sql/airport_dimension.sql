-- Airports with English name and city and parsed signed coordinates.
WITH p AS (
    SELECT *, regexp_matches(coordinates, '^\(\s*[+-]?[0-9]+(\.[0-9]+)?\s*,\s*[+-]?[0-9]+(\.[0-9]+)?\s*\)$') AS ok
    FROM airports_data
)
SELECT airport_code,
       CASE WHEN json_valid(airport_name) THEN json_extract_string(airport_name, '$.en') END AS airport_name,
       CASE WHEN json_valid(city) THEN json_extract_string(city, '$.en') END AS city,
       coordinates, timezone,
       CASE WHEN ok THEN CAST(trim(split_part(trim(coordinates, '() '), ',', 1)) AS DOUBLE) END AS long,
       CASE WHEN ok THEN CAST(trim(split_part(trim(coordinates, '() '), ',', 2)) AS DOUBLE) END AS lat
FROM p
