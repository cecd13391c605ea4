-- Departures and mean whole-second delay in minutes per departure code and scheduled hour.
SELECT departure_airport, CAST(hour(scheduled_departure) AS INTEGER) AS hour, count(*) AS num_flights,
       sum(floor(epoch_us(actual_departure) / 1000000) - floor(epoch_us(scheduled_departure) / 1000000))
           / count(actual_departure) / 60.0
           AS avg_delay_minutes
FROM flights GROUP BY 1, 2
