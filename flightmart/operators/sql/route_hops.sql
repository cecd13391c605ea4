-- Shortest directed hop counts between different known airports over flight edges.
WITH RECURSIVE e AS (
    SELECT DISTINCT departure_airport AS src, arrival_airport AS dst FROM flights
    WHERE departure_airport <> arrival_airport
      AND departure_airport IN (SELECT airport_code FROM airports_data)
      AND arrival_airport IN (SELECT airport_code FROM airports_data)
), r(src, dst, hops) AS (
    SELECT src, dst, 1 FROM e
    UNION
    SELECT r.src, e.dst, r.hops + 1 FROM r JOIN e ON r.dst = e.src
    WHERE r.hops < (SELECT count(*) FROM airports_data)
)
SELECT src AS from_airport, dst AS to_airport, CAST(min(hops) AS INTEGER) AS hops
FROM r WHERE src <> dst GROUP BY 1, 2
