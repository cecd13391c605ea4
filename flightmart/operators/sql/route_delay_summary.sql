-- Statistics of the four rounded per-route delay measures, each route weighted once.
WITH d AS (
    SELECT (CASE WHEN json_valid(dp.city) THEN json_extract_string(dp.city, '$.en') END) || '-' ||
           (CASE WHEN json_valid(ar.city) THEN json_extract_string(ar.city, '$.en') END) AS connection,
           (epoch_us(f.actual_departure) - epoch_us(f.scheduled_departure)) / 1e6 AS dep,
           (epoch_us(f.actual_arrival) - epoch_us(f.scheduled_arrival)) / 1e6 AS arr
    FROM flights f
    LEFT JOIN airports_data dp ON f.departure_airport = dp.airport_code
    LEFT JOIN airports_data ar ON f.arrival_airport = ar.airport_code
    WHERE f.actual_departure IS NOT NULL AND f.actual_arrival IS NOT NULL
      AND f.scheduled_departure IS NOT NULL AND f.scheduled_arrival IS NOT NULL
), m AS (
    SELECT connection, CAST(printf('%.2f', avg(dep)) AS DOUBLE) AS s_dep, CAST(printf('%.2f', avg(arr)) AS DOUBLE) AS s_arr
    FROM d GROUP BY 1
), r AS (
    SELECT s_dep AS avg_departure_delay_seconds, s_arr AS avg_arrival_delay_seconds,
           CAST(printf('%.2f', s_dep / 60) AS DOUBLE) AS avg_departure_delay_minutes,
           CAST(printf('%.2f', s_arr / 60) AS DOUBLE) AS avg_arrival_delay_minutes
    FROM m
), long AS (
    UNPIVOT r ON avg_departure_delay_seconds, avg_arrival_delay_seconds,
                 avg_departure_delay_minutes, avg_arrival_delay_minutes
    INTO NAME metric VALUE value
)
SELECT metric, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long GROUP BY metric
