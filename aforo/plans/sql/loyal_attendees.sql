-- People with at least ten distinct shows attended.
WITH first_rows AS (
  SELECT person_id, show_id, arg_min_null(rating, seq) AS r0 FROM attendance GROUP BY person_id, show_id
)
SELECT f.person_id, COUNT(*) AS shows, COUNT(DISTINCT s.venue_id) AS venues,
       COUNT(CASE WHEN r0 BETWEEN 0 AND 5 THEN r0 END) AS ratings,
       MIN(s.show_date) AS first_date, MAX(s.show_date) AS last_date
FROM first_rows f JOIN shows s ON s.show_id = f.show_id
WHERE f.person_id IN (SELECT person_id FROM people)
GROUP BY f.person_id HAVING COUNT(*) >= 10
