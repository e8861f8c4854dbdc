-- Status of every person id change request.
WITH ids AS (
  SELECT old_person_id AS id FROM person_rekeys
  UNION ALL SELECT new_person_id FROM person_rekeys WHERE new_person_id <> old_person_id
), n AS (SELECT id, COUNT(*) AS c FROM ids GROUP BY id)
SELECT r.old_person_id, r.new_person_id,
  CASE WHEN r.old_person_id NOT IN (SELECT person_id FROM people) THEN 'unknown'
       WHEN r.new_person_id IN (SELECT person_id FROM people)
         OR (SELECT c FROM n WHERE n.id = r.old_person_id) > 1
         OR (SELECT c FROM n WHERE n.id = r.new_person_id) > 1 THEN 'collision'
       ELSE 'applied' END AS status
FROM person_rekeys r
