-- The daily airport table: daily occupancy left-joined to the five other daily metrics on (date, airport).
WITH names AS (
    SELECT airport_code,
           CASE WHEN json_valid(airport_name) THEN json_extract_string(airport_name, '$.en') END AS airport
    FROM airports_data
), legs AS (
    SELECT flight_id, count(*) AS legs FROM ticket_flights GROUP BY 1
), cap AS (
    SELECT aircraft_code, count(*) AS seats FROM seats
    WHERE aircraft_code IN (SELECT aircraft_code FROM aircrafts_data) GROUP BY 1
), occ AS (
    SELECT CAST(f.scheduled_departure AS DATE) AS date, n.airport,
           CASE WHEN sum(c.seats) > 0 THEN sum(l.legs) / sum(c.seats) * 100 END AS avg_occupancy_percent,
           CAST(sum(l.legs) AS BIGINT) AS num_of_passengers,
           count(*) AS num_of_flights
    FROM flights f
    LEFT JOIN legs l ON f.flight_id = l.flight_id
    LEFT JOIN cap c ON f.aircraft_code = c.aircraft_code
    LEFT JOIN names n ON f.departure_airport = n.airport_code
    GROUP BY 1, 2
), fcap AS (
    SELECT aircraft_code,
           nullif(count(*) FILTER (WHERE fare_conditions = 'Economy'), 0) AS e_s,
           nullif(count(*) FILTER (WHERE fare_conditions = 'Business'), 0) AS b_s,
           nullif(count(*) FILTER (WHERE fare_conditions = 'Comfort'), 0) AS c_s
    FROM seats GROUP BY 1
    HAVING count(*) FILTER (WHERE fare_conditions = 'Economy') > 0
), flegs AS (
    SELECT flight_id,
           nullif(count(*) FILTER (WHERE fare_conditions = 'Economy'), 0) AS e_l,
           nullif(count(*) FILTER (WHERE fare_conditions = 'Business'), 0) AS b_l,
           nullif(count(*) FILTER (WHERE fare_conditions = 'Comfort'), 0) AS c_l
    FROM ticket_flights GROUP BY 1
    HAVING count(*) FILTER (WHERE fare_conditions = 'Economy') > 0
), fare AS (
    SELECT CAST(f.scheduled_departure AS DATE) AS date, n.airport,
           CASE WHEN sum(c.e_s) > 0 THEN sum(l.e_l) / sum(c.e_s) * 100 END AS e,
           CASE WHEN sum(c.b_s) > 0 THEN sum(l.b_l) / sum(c.b_s) * 100 END AS b,
           CASE WHEN sum(c.c_s) > 0 THEN sum(l.c_l) / sum(c.c_s) * 100 END AS c
    FROM flights f
    JOIN fcap c ON f.aircraft_code = c.aircraft_code
    LEFT JOIN flegs l ON f.flight_id = l.flight_id
    JOIN names n ON f.departure_airport = n.airport_code
    GROUP BY 1, 2
), sales AS (
    SELECT CAST(b.book_date AS DATE) AS date, n.airport, count(*) AS num_of_bookings
    FROM bookings b
    JOIN tickets t ON b.book_ref = t.book_ref
    JOIN ticket_flights tf ON t.ticket_no = tf.ticket_no
    JOIN flights f ON tf.flight_id = f.flight_id
    JOIN names n ON f.departure_airport = n.airport_code
    GROUP BY 1, 2
), delay AS (
    SELECT CAST(f.scheduled_departure AS DATE) AS date, n.airport,
           sum(floor(epoch_us(f.actual_departure) / 1000000) - floor(epoch_us(f.scheduled_departure) / 1000000))
           / count(f.actual_departure) / 60.0 AS d
    FROM flights f LEFT JOIN names n ON f.departure_airport = n.airport_code
    WHERE f.actual_departure IS NOT NULL
    GROUP BY 1, 2
)
SELECT o.date, o.airport, o.avg_occupancy_percent,
       fare.e AS avg_occ_economy_percent, fare.b AS avg_occ_business_percent, fare.c AS avg_occ_comfort_percent,
       s.num_of_bookings, d.d AS avg_delay_in_minutes,
       CASE WHEN o.airport IS NOT NULL THEN o.num_of_passengers END AS num_of_passengers,
       CASE WHEN o.airport IS NOT NULL THEN o.num_of_flights END AS num_of_flights
FROM occ o
LEFT JOIN fare ON fare.date = o.date AND fare.airport = o.airport
LEFT JOIN sales s ON s.date = o.date AND s.airport = o.airport
LEFT JOIN delay d ON d.date = o.date AND d.airport = o.airport
