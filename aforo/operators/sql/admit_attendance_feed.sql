-- Attendance admitted in seq order; the first rule each rejected row breaks.
WITH a AS (SELECT DISTINCT seq, person_id, show_id, rating FROM attendance),
j AS (
  SELECT a.*, s.show_id IS NOT NULL AS show_known, s.show_date, v.capacity,
         a.person_id IN (SELECT person_id FROM people) AS person_known
  FROM a LEFT JOIN shows s ON s.show_id = a.show_id LEFT JOIN venues v ON v.venue_id = s.venue_id
), r1 AS (
  SELECT *, CASE
    WHEN rating IS NOT NULL AND (rating < 0 OR rating > 5) THEN 'rating_range'
    WHEN NOT person_known OR NOT show_known THEN 'foreign_key'
    WHEN rating IS NOT NULL AND show_date > DATE '2026-06-30' THEN 'future_rating' END AS rule
  FROM j
), r2 AS (
  SELECT *, CASE WHEN rule IS NULL AND
    row_number() OVER (PARTITION BY person_id, show_id, rule IS NULL ORDER BY seq) > 1 THEN 'primary_key' ELSE rule END AS rule2
  FROM r1
), r3 AS (
  SELECT *, CASE WHEN rule2 IS NULL AND capacity IS NOT NULL AND
    row_number() OVER (PARTITION BY show_id, rule2 IS NULL ORDER BY seq) > greatest(capacity, 0) THEN 'capacity' ELSE rule2 END AS rule3
  FROM r2
)
SELECT seq, person_id, show_id, rating, rule3 AS rule FROM r3
