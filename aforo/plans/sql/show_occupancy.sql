-- Shows whose attendees reach 20 percent of capacity, rounded half up to 2 places first.
WITH pairs AS (SELECT DISTINCT person_id, show_id FROM attendance),
per_show AS (
  SELECT s.show_id, s.show_name, v.capacity, COUNT(p.person_id) AS attendees
  FROM shows s JOIN venues v ON v.venue_id = s.venue_id
  LEFT JOIN pairs p ON p.show_id = s.show_id
  GROUP BY s.show_id, s.show_name, v.capacity
), pct AS (
  SELECT *, CASE WHEN capacity <> 0 THEN
      sign(capacity) * ((20000 * attendees + abs(capacity)) // (2 * abs(capacity))) END AS bp
  FROM per_show
)
SELECT show_id, show_name, attendees, capacity, CAST(bp AS DECIMAL(18,0)) * 0.01 AS occupancy_pct
FROM pct WHERE bp >= 2000
