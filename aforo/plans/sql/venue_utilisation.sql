-- Per venue: shows, attendees, revenue and mean occupancy of its shows.
WITH att AS (SELECT show_id, COUNT(DISTINCT person_id) AS attendees FROM attendance GROUP BY show_id),
per_show AS (
  SELECT s.venue_id, COALESCE(a.attendees, 0) AS attendees, COALESCE(a.attendees, 0) * s.ticket_price AS revenue
  FROM shows s LEFT JOIN att a ON a.show_id = s.show_id
), per_venue AS (
  SELECT venue_id, COUNT(*) AS shows, SUM(attendees) AS attendees, SUM(revenue) AS revenue
  FROM per_show GROUP BY venue_id
)
SELECT v.venue_id, v.venue_name, COALESCE(p.shows, 0) AS shows, COALESCE(p.attendees, 0) AS attendees,
       COALESCE(p.revenue, 0) AS revenue,
       CASE WHEN v.capacity > 0 AND p.shows > 0 THEN
         CAST((20000 * p.attendees + p.shows * v.capacity) // (2 * p.shows * v.capacity) AS DECIMAL(18,0)) * 0.01
       END AS mean_occupancy_pct
FROM venues v LEFT JOIN per_venue p ON p.venue_id = v.venue_id
