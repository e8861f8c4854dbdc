-- Per town and month: shows, attendees and revenue.
WITH att AS (SELECT show_id, COUNT(DISTINCT person_id) AS attendees FROM attendance GROUP BY show_id)
SELECT v.locality, CAST(date_trunc('month', s.show_date) AS DATE) AS month, COUNT(*) AS shows,
       SUM(COALESCE(a.attendees, 0)) AS attendees,
       COALESCE(SUM(COALESCE(a.attendees, 0) * s.ticket_price), 0) AS revenue
FROM shows s JOIN venues v ON v.venue_id = s.venue_id LEFT JOIN att a ON a.show_id = s.show_id
GROUP BY v.locality, CAST(date_trunc('month', s.show_date) AS DATE)
