-- Per-class occupancy with Economy-first rules, plus a padding row per airport without a taking-part flight.
WITH names AS (
    SELECT airport_code,
           CASE WHEN json_valid(airport_name) THEN json_extract_string(airport_name, '$.en') END AS airport
    FROM airports_data
), cap AS (
    SELECT aircraft_code,
           nullif(count(*) FILTER (WHERE fare_conditions = 'Economy'), 0) AS e_s,
           nullif(count(*) FILTER (WHERE fare_conditions = 'Business'), 0) AS b_s,
           nullif(count(*) FILTER (WHERE fare_conditions = 'Comfort'), 0) AS c_s
    FROM seats GROUP BY 1
    HAVING count(*) FILTER (WHERE fare_conditions = 'Economy') > 0
), legs AS (
    SELECT flight_id,
           nullif(count(*) FILTER (WHERE fare_conditions = 'Economy'), 0) AS e_l,
           nullif(count(*) FILTER (WHERE fare_conditions = 'Business'), 0) AS b_l,
           nullif(count(*) FILTER (WHERE fare_conditions = 'Comfort'), 0) AS c_l
    FROM ticket_flights GROUP BY 1
    HAVING count(*) FILTER (WHERE fare_conditions = 'Economy') > 0
), fl AS (
    SELECT CAST(f.scheduled_departure AS DATE) AS date, f.departure_airport,
           l.e_l, l.b_l, l.c_l, c.e_s, c.b_s, c.c_s
    FROM flights f
    JOIN cap c ON f.aircraft_code = c.aircraft_code
    LEFT JOIN legs l ON f.flight_id = l.flight_id
)
SELECT fl.date, n.airport,
       CASE WHEN sum(e_s) > 0 THEN sum(e_l) / sum(e_s) * 100 END AS avg_occ_economy_percent,
       CASE WHEN sum(b_s) > 0 THEN sum(b_l) / sum(b_s) * 100 END AS avg_occ_business_percent,
       CASE WHEN sum(c_s) > 0 THEN sum(c_l) / sum(c_s) * 100 END AS avg_occ_comfort_percent
FROM names n LEFT JOIN fl ON fl.departure_airport = n.airport_code
GROUP BY 1, 2
