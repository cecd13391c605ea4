-- Flights per scheduled UTC day.
SELECT CAST(scheduled_departure AS DATE) AS date, count(*) AS num_of_flights FROM flights GROUP BY 1
