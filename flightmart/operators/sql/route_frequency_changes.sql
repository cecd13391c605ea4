WITH city AS (SELECT airport_code, CASE WHEN json_valid(city) THEN city ->> '$.en' END AS city FROM airports_data),
f AS (SELECT d.city || '-' || a.city AS connection, date_trunc('week', scheduled_departure)::DATE AS week
      FROM flights LEFT JOIN city d ON d.airport_code = departure_airport LEFT JOIN city a ON a.airport_code = arrival_airport),
weeks AS (SELECT unnest(generate_series(min(week)::TIMESTAMP, max(week)::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week FROM f),
grid AS (SELECT connection, week FROM (SELECT DISTINCT connection FROM f), weeks),
n AS (SELECT g.connection, g.week, count(f.week) AS n FROM grid g
      LEFT JOIN f ON f.connection IS NOT DISTINCT FROM g.connection AND f.week = g.week GROUP BY 1, 2),
c AS (SELECT *, lag(n) OVER (PARTITION BY connection ORDER BY week) AS before FROM n)
SELECT connection, week AS week_start, n AS num_flights, before AS previous_num_flights, n - before AS change FROM c WHERE n <> before
