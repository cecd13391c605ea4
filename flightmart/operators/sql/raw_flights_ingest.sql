-- Flights per first failed validation check.
SELECT CASE
         WHEN departure_airport IS NULL OR departure_airport NOT IN (SELECT airport_code FROM airports_data) THEN 'unknown_departure_airport'
         WHEN arrival_airport IS NULL OR arrival_airport NOT IN (SELECT airport_code FROM airports_data) THEN 'unknown_arrival_airport'
         WHEN aircraft_code IS NULL OR aircraft_code NOT IN (SELECT aircraft_code FROM aircrafts_data) THEN 'unknown_aircraft'
         WHEN status IS NULL OR status NOT IN ('Scheduled', 'On Time', 'Delayed', 'Departed', 'Arrived', 'Cancelled') THEN 'bad_status'
         WHEN actual_arrival < actual_departure THEN 'arrival_before_departure'
         ELSE 'valid' END AS reason,
       count(*) AS num_rows
FROM flights GROUP BY 1
