-- Per show with a known venue: revenue minus artist fees minus rent.
WITH bf AS (
  SELECT show_id, person_id, arg_min_null(fee, seq) AS f0 FROM bookings GROUP BY show_id, person_id
), fees AS (SELECT show_id, SUM(CASE WHEN f0 > 0 THEN f0 END) AS cost FROM bf GROUP BY show_id),
att AS (SELECT show_id, COUNT(DISTINCT person_id) AS attendees FROM attendance GROUP BY show_id)
SELECT s.show_id, s.venue_id, COALESCE(a.attendees, 0) AS attendees,
       COALESCE(a.attendees, 0) * s.ticket_price AS revenue,
       COALESCE(f.cost, 0) AS artist_cost, v.rent,
       COALESCE(a.attendees, 0) * s.ticket_price - COALESCE(f.cost, 0) - v.rent AS margin
FROM shows s JOIN venues v ON v.venue_id = s.venue_id
LEFT JOIN att a ON a.show_id = s.show_id LEFT JOIN fees f ON f.show_id = s.show_id
