-- Departures and mean whole-second delay in minutes per UTC day and departure code.
SELECT CAST(scheduled_departure AS DATE) AS date, departure_airport, count(*) AS num_flights,
       sum(floor(epoch_us(actual_departure) / 1000000) - floor(epoch_us(scheduled_departure) / 1000000))
           / count(actual_departure) / 60.0
           AS avg_delay_minutes
FROM flights GROUP BY 1, 2
