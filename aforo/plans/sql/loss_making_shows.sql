-- Shows whose artist fees exceed attendees times ticket price.
WITH bf AS (
  SELECT show_id, person_id, arg_min_null(fee, seq) AS f0 FROM bookings GROUP BY show_id, person_id
), fees AS (SELECT show_id, SUM(CASE WHEN f0 > 0 THEN f0 END) AS artist_cost FROM bf GROUP BY show_id),
att AS (SELECT show_id, COUNT(DISTINCT person_id) AS attendees FROM attendance GROUP BY show_id)
SELECT s.show_id, s.show_name, f.artist_cost, COALESCE(a.attendees, 0) * s.ticket_price AS revenue
FROM shows s JOIN fees f ON f.show_id = s.show_id LEFT JOIN att a ON a.show_id = s.show_id
WHERE f.artist_cost > COALESCE(a.attendees, 0) * s.ticket_price
