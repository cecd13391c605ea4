-- Flights, legs, seats and occupancy per connection and departure month.
WITH l AS (SELECT flight_id, count(*) AS legs FROM ticket_flights GROUP BY 1),
cap AS (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY 1),
r AS (
    SELECT (CASE WHEN json_valid(dp.city) THEN json_extract_string(dp.city, '$.en') END) || '-' ||
           (CASE WHEN json_valid(ar.city) THEN json_extract_string(ar.city, '$.en') END) AS connection,
           CAST(date_trunc('month', f.scheduled_departure) AS DATE) AS month,
           count(*) AS num_flights, CAST(coalesce(sum(l.legs), 0) AS BIGINT) AS legs_sold,
           CAST(coalesce(sum(cap.seats), 0) AS BIGINT) AS seats_offered
    FROM flights f
    LEFT JOIN l ON f.flight_id = l.flight_id
    LEFT JOIN cap ON f.aircraft_code = cap.aircraft_code
    LEFT JOIN airports_data dp ON f.departure_airport = dp.airport_code
    LEFT JOIN airports_data ar ON f.arrival_airport = ar.airport_code
    GROUP BY 1, 2
)
SELECT *, CASE WHEN seats_offered > 0 THEN legs_sold / seats_offered * 100 END AS occupancy_percent FROM r
