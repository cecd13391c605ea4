-- Mean of defined per-flight occupancy ratios per day (dd-MM-yyyy) and airport, as '#,##0.00' text.
WITH legs AS (SELECT flight_id, count(*) AS legs FROM ticket_flights GROUP BY 1),
cap AS (SELECT aircraft_code, count(*) AS seats FROM seats
        WHERE aircraft_code IN (SELECT aircraft_code FROM aircrafts_data) GROUP BY 1),
r AS (
    SELECT CAST(f.scheduled_departure AS DATE) AS d,
           CASE WHEN json_valid(a.airport_name) THEN json_extract_string(a.airport_name, '$.en') END AS airport,
           avg(l.legs / c.seats * 100) AS m
    FROM flights f
    LEFT JOIN legs l ON f.flight_id = l.flight_id
    LEFT JOIN cap c ON f.aircraft_code = c.aircraft_code
    LEFT JOIN airports_data a ON f.departure_airport = a.airport_code
    GROUP BY 1, 2
)
SELECT strftime(d, '%d-%m-%Y') AS date, airport,
       CASE WHEN m IS NOT NULL THEN format('{:,.2f}', m) END AS avg_occupancy_percent
FROM r
