-- One row per flight with its day, departure-airport name, leg/seat/boarding counts and delay.
WITH legs AS (
    SELECT flight_id, count(*) AS legs,
           count(*) FILTER (WHERE fare_conditions = 'Economy') AS e,
           count(*) FILTER (WHERE fare_conditions = 'Business') AS b,
           count(*) FILTER (WHERE fare_conditions = 'Comfort') AS c
    FROM ticket_flights GROUP BY 1
), cap AS (
    SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY 1
), bp AS (
    SELECT flight_id, count(*) AS boarded FROM boarding_passes GROUP BY 1
)
SELECT f.flight_id, CAST(f.scheduled_departure AS DATE) AS date,
       CASE WHEN json_valid(a.airport_name) THEN json_extract_string(a.airport_name, '$.en') END AS airport,
       coalesce(l.legs, 0) AS legs, coalesce(l.e, 0) AS economy_legs, coalesce(l.b, 0) AS business_legs,
       coalesce(l.c, 0) AS comfort_legs, coalesce(c.seats, 0) AS seats, coalesce(bp.boarded, 0) AS boarded,
       (floor(epoch_us(f.actual_departure) / 1000000) - floor(epoch_us(f.scheduled_departure) / 1000000)) / 60.0
           AS delay_minutes
FROM flights f
LEFT JOIN legs l ON f.flight_id = l.flight_id
LEFT JOIN cap c ON f.aircraft_code = c.aircraft_code
LEFT JOIN bp ON f.flight_id = bp.flight_id
LEFT JOIN airports_data a ON f.departure_airport = a.airport_code
