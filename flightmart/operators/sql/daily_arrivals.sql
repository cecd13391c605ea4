-- Flights per scheduled arrival day (dd-MM-yyyy) and arrival-airport name.
SELECT strftime(CAST(f.scheduled_arrival AS DATE), '%d-%m-%Y') AS date,
       CASE WHEN json_valid(a.airport_name) THEN json_extract_string(a.airport_name, '$.en') END AS arrival_airport,
       count(*) AS num_of_flights
FROM flights f LEFT JOIN airports_data a ON f.arrival_airport = a.airport_code
GROUP BY 1, 2
