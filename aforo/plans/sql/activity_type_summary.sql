-- Per normalised kind of activity: activities, shows, attendees and rounded mean rating.
WITH first_rows AS (
  SELECT person_id, show_id, arg_min_null(rating, seq) AS r0 FROM attendance GROUP BY person_id, show_id
), pairs AS (SELECT show_id, CASE WHEN r0 BETWEEN 0 AND 5 THEN r0 END AS rating FROM first_rows),
typed AS (
  SELECT activity_id,
    NULLIF(lower(trim(regexp_replace(activity_type, '\s+', ' ', 'g'))), '') AS activity_type
  FROM activities
), per_type AS (SELECT activity_type, COUNT(*) AS activities FROM typed GROUP BY activity_type),
per_show AS (
  SELECT t.activity_type, s.show_id, COUNT(p.show_id) AS attendees, COUNT(p.rating) AS n, SUM(p.rating) AS rsum
  FROM shows s JOIN typed t ON t.activity_id = s.activity_id LEFT JOIN pairs p ON p.show_id = s.show_id
  GROUP BY t.activity_type, s.show_id
), shows_per_type AS (
  SELECT activity_type, COUNT(*) AS shows, SUM(attendees) AS attendees, SUM(n) AS n, SUM(rsum) AS rsum
  FROM per_show GROUP BY activity_type
)
SELECT t.activity_type, t.activities, COALESCE(s.shows, 0) AS shows, COALESCE(s.attendees, 0) AS attendees,
  CASE WHEN s.n > 0 THEN CAST((200 * s.rsum + s.n) // (2 * s.n) AS DECIMAL(18,0)) * 0.01 END AS avg_rating
FROM per_type t LEFT JOIN shows_per_type s ON s.activity_type IS NOT DISTINCT FROM t.activity_type
