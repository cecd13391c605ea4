-- Boarded passes over seats (any model) per connection, in percent to 2 places; routes without boardings dropped.
WITH bp AS (SELECT flight_id, count(*) AS boarded FROM boarding_passes GROUP BY 1),
cap AS (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY 1),
r AS (
    SELECT (CASE WHEN json_valid(dp.city) THEN json_extract_string(dp.city, '$.en') END) || '-' ||
           (CASE WHEN json_valid(ar.city) THEN json_extract_string(ar.city, '$.en') END) AS connection,
           sum(bp.boarded) AS boarded, sum(cap.seats) AS seats
    FROM flights f
    LEFT JOIN bp ON f.flight_id = bp.flight_id
    LEFT JOIN cap ON f.aircraft_code = cap.aircraft_code
    LEFT JOIN airports_data dp ON f.departure_airport = dp.airport_code
    LEFT JOIN airports_data ar ON f.arrival_airport = ar.airport_code
    GROUP BY 1
)
SELECT connection,
       CASE WHEN seats > 0 THEN CAST(printf('%.2f', boarded / seats * 100) AS DOUBLE) END AS occupied_percentage
FROM r WHERE boarded IS NOT NULL
