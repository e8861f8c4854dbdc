-- Artists grouped by chains of shared shows: reachability closure, smallest id per group.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT b.show_id, b.person_id FROM bookings b
  WHERE b.person_id IN (SELECT person_id FROM artists) AND b.show_id IN (SELECT show_id FROM shows)
), links AS (
  SELECT DISTINCT x.person_id AS a, y.person_id AS b FROM pairs x JOIN pairs y ON x.show_id = y.show_id
), reach(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
), groups AS (SELECT a AS person_id, MIN(b) AS group_id FROM reach GROUP BY a)
SELECT person_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM groups
