SELECT flight_no, count(*) AS num_flights, count(*) FILTER (lower(trim(status)) = 'cancelled') AS num_cancelled,
       count(actual_arrival) AS num_arrived, count(*) FILTER (actual_arrival < scheduled_arrival + INTERVAL 15 MINUTE) AS num_on_time,
       count(*) FILTER (actual_arrival < scheduled_arrival + INTERVAL 15 MINUTE) / nullif(count(actual_arrival), 0) AS on_time_share
FROM flights GROUP BY 1
