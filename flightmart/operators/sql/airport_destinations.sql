-- Flights and distinct arrival codes per departure code and departure month.
SELECT departure_airport, CAST(date_trunc('month', scheduled_departure) AS DATE) AS month, count(*) AS num_flights,
       count(DISTINCT arrival_airport) AS num_destinations
FROM flights GROUP BY 1, 2
