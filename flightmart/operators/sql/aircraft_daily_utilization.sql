-- Non-cancelled flights and scheduled block hours per aircraft code and day.
SELECT aircraft_code, CAST(scheduled_departure AS DATE) AS date, count(*) AS num_flights,
       sum(epoch_us(scheduled_arrival) - epoch_us(scheduled_departure)) / 3600000000.0 AS block_hours
FROM flights
WHERE status IS DISTINCT FROM 'Cancelled'
GROUP BY 1, 2
