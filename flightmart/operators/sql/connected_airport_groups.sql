-- Connected groups of known airports linked by flights either way; group id is the smallest code.
WITH RECURSIVE links AS (
    SELECT departure_airport AS a, arrival_airport AS b FROM flights
    WHERE departure_airport IN (SELECT airport_code FROM airports_data)
      AND arrival_airport IN (SELECT airport_code FROM airports_data)
    UNION
    SELECT arrival_airport, departure_airport FROM flights
    WHERE departure_airport IN (SELECT airport_code FROM airports_data)
      AND arrival_airport IN (SELECT airport_code FROM airports_data)
), reach(a, b) AS (
    SELECT airport_code, airport_code FROM airports_data
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
), g AS (
    SELECT a AS airport_code, min(b) AS group_id FROM reach GROUP BY 1
)
SELECT airport_code, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
