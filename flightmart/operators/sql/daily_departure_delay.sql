-- Mean whole-second departure delay in minutes per UTC day and departure-airport name.
WITH names AS (
    SELECT airport_code,
           CASE WHEN json_valid(airport_name) THEN json_extract_string(airport_name, '$.en') END AS airport
    FROM airports_data
)
SELECT CAST(f.scheduled_departure AS DATE) AS date, n.airport,
       sum(floor(epoch_us(f.actual_departure) / 1000000) - floor(epoch_us(f.scheduled_departure) / 1000000))
           / count(f.actual_departure) / 60.0
           AS avg_delay_in_minutes
FROM flights f LEFT JOIN names n ON f.departure_airport = n.airport_code
WHERE f.actual_departure IS NOT NULL AND f.scheduled_departure IS NOT NULL
GROUP BY 1, 2
