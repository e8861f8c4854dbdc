-- Per show with a known venue and activity: attendees, rounded mean rating, revenue.
WITH first_rows AS (
  SELECT person_id, show_id, arg_min_null(rating, seq) AS r0
  FROM attendance GROUP BY person_id, show_id
), pairs AS (
  SELECT person_id, show_id, CASE WHEN r0 BETWEEN 0 AND 5 THEN r0 END AS rating FROM first_rows
)
SELECT s.show_id, s.show_name, v.venue_name, a.activity_name, s.show_date, s.ticket_price,
       COUNT(p.person_id) AS attendees,
       CASE WHEN COUNT(p.rating) > 0 THEN
         CAST((200 * SUM(p.rating) + COUNT(p.rating)) // (2 * COUNT(p.rating)) AS DECIMAL(18,0)) * 0.01 END AS avg_rating,
       COUNT(p.person_id) * s.ticket_price AS revenue
FROM shows s
JOIN venues v ON v.venue_id = s.venue_id
JOIN activities a ON a.activity_id = s.activity_id
LEFT JOIN pairs p ON p.show_id = s.show_id
GROUP BY s.show_id, s.show_name, v.venue_name, a.activity_name, s.show_date, s.ticket_price
