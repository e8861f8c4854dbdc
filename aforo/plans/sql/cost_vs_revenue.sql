-- Cost against revenue as a join of bookings and attendance on the show computes them.
WITH bf AS (
  SELECT show_id, person_id, arg_min_null(fee, seq) AS f0 FROM bookings GROUP BY show_id, person_id
), bp AS (SELECT show_id, person_id, CASE WHEN f0 > 0 THEN f0 END AS fee FROM bf),
ap AS (SELECT DISTINCT person_id, show_id FROM attendance),
joined AS (
  SELECT s.show_id, s.show_name, s.ticket_price, b.person_id AS artist, b.fee, a.person_id AS attendee
  FROM shows s JOIN bp b ON b.show_id = s.show_id LEFT JOIN ap a ON a.show_id = s.show_id
)
SELECT show_id, show_name, SUM(fee) AS artist_cost, COUNT(attendee) * MIN(ticket_price) AS revenue
FROM joined GROUP BY show_id, show_name
HAVING SUM(fee) > COUNT(attendee) * MIN(ticket_price)
