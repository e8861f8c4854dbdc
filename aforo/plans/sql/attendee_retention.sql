-- People by the month of their first show, and how many see a show in each later month.
WITH m AS (
  SELECT DISTINCT a.person_id, date_trunc('month', s.show_date) AS visited
  FROM attendance a JOIN shows s ON s.show_id = a.show_id
  WHERE a.person_id IN (SELECT person_id FROM people)
), c AS (SELECT person_id, MIN(visited) AS cohort FROM m GROUP BY person_id),
size AS (SELECT cohort, COUNT(*) AS everyone FROM c GROUP BY cohort)
SELECT CAST(c.cohort AS DATE) AS cohort, CAST(datediff('month', c.cohort, m.visited) AS INTEGER) AS months_later,
  COUNT(DISTINCT m.person_id) AS people, COUNT(DISTINCT m.person_id) / MAX(size.everyone) AS share
FROM m JOIN c ON c.person_id = m.person_id JOIN size ON size.cohort = c.cohort
GROUP BY 1, 2
