-- Per known show: attendee pairs, ratings of their first rows, and the last seq seen.
WITH f AS (
  SELECT person_id, show_id, arg_min_null(rating, seq) AS r0 FROM attendance GROUP BY person_id, show_id
), p AS (SELECT show_id, CASE WHEN r0 BETWEEN 0 AND 5 THEN r0 END AS rating FROM f)
SELECT p.show_id, COUNT(*) AS attendees, COUNT(p.rating) AS ratings, COALESCE(SUM(p.rating), 0) AS rating_sum,
       (SELECT MAX(seq) FROM attendance t WHERE t.show_id = p.show_id) AS last_seq
FROM p WHERE p.show_id IN (SELECT show_id FROM shows)
GROUP BY p.show_id
