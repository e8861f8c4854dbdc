-- Per show and rating value: pairs that gave it and their share.
WITH first_rows AS (
  SELECT person_id, show_id, arg_min_null(rating, seq) AS r0 FROM attendance GROUP BY person_id, show_id
), rated AS (
  SELECT show_id, r0 AS rating FROM first_rows
  WHERE r0 BETWEEN 0 AND 5 AND show_id IN (SELECT show_id FROM shows)
), c AS (SELECT show_id, rating, COUNT(*) AS ratings FROM rated GROUP BY show_id, rating)
SELECT show_id, rating, ratings, ratings / SUM(ratings) OVER (PARTITION BY show_id) AS share FROM c
