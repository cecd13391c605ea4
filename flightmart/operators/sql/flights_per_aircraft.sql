-- Flights per aircraft code, NULL code included.
SELECT aircraft_code, count(*) AS num_of_flights FROM flights GROUP BY 1
