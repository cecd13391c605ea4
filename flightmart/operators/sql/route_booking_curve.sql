WITH used AS (SELECT * FROM flights WHERE actual_departure IS NOT NULL),
capacity AS (
  SELECT departure_airport, arrival_airport, count(seat_no) AS seats FROM used LEFT JOIN seats USING (aircraft_code) GROUP BY 1, 2),
sold AS (
  SELECT departure_airport, arrival_airport, (scheduled_departure::DATE - book_date::DATE)::INT AS days_before, count(*) AS legs_sold
  FROM (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights) JOIN used USING (flight_id) JOIN tickets USING (ticket_no) JOIN bookings USING (book_ref)
  WHERE book_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.departure_airport, a.arrival_airport, a.days_before, a.legs_sold, sum(b.legs_sold)::BIGINT AS legs_so_far, seats,
       sum(b.legs_sold) / nullif(seats, 0) AS booked_share
FROM sold a JOIN sold b ON a.departure_airport = b.departure_airport AND a.arrival_airport = b.arrival_airport AND b.days_before >= a.days_before
JOIN capacity c ON c.departure_airport = a.departure_airport AND c.arrival_airport = a.arrival_airport
GROUP BY 1, 2, 3, 4, 6
