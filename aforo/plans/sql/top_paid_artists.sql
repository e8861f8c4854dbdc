-- Highest-paid artists of each show, ties kept, all of them when no fee is known.
WITH first_rows AS (
  SELECT show_id, person_id, arg_min_null(fee, seq) AS f0 FROM bookings GROUP BY show_id, person_id
), pairs AS (
  SELECT b.show_id, b.person_id, CASE WHEN f0 > 0 THEN f0 END AS fee
  FROM first_rows b
  WHERE b.person_id IN (SELECT person_id FROM artists) AND b.show_id IN (SELECT show_id FROM shows)
), ranked AS (
  SELECT *, RANK() OVER (PARTITION BY show_id ORDER BY fee DESC NULLS LAST) AS rk FROM pairs
)
SELECT r.show_id, r.person_id, a.stage_name, s.show_name, r.fee
FROM ranked r JOIN artists a ON a.person_id = r.person_id JOIN shows s ON s.show_id = r.show_id
WHERE rk = 1
