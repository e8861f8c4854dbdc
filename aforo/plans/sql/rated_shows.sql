-- Shows with at least three ratings and their rounded mean.
WITH first_rows AS (
  SELECT person_id, show_id, arg_min_null(rating, seq) AS r0 FROM attendance GROUP BY person_id, show_id
), pairs AS (
  SELECT show_id, CASE WHEN r0 BETWEEN 0 AND 5 THEN r0 END AS rating FROM first_rows
)
SELECT s.show_id, s.show_name,
       CAST((200 * SUM(p.rating) + COUNT(p.rating)) // (2 * COUNT(p.rating)) AS DECIMAL(18,0)) * 0.01 AS avg_rating,
       COUNT(p.rating) AS rating_count
FROM shows s JOIN pairs p ON p.show_id = s.show_id
GROUP BY s.show_id, s.show_name
HAVING COUNT(p.rating) >= 3
