-- Per person: a well-formed email and the valid phone numbers.
WITH ph AS (
  SELECT person_id, list_sort(list(DISTINCT phone)) AS phones
  FROM phones WHERE regexp_full_match(phone, '[0-9]{9}') GROUP BY person_id
), p AS (
  SELECT person_id,
    CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AND length(email) <= 50
         THEN email END AS email
  FROM people
)
SELECT p.person_id, p.email, COALESCE(ph.phones, []::VARCHAR[]) AS phones,
       p.email IS NOT NULL OR ph.phones IS NOT NULL AS contactable
FROM p LEFT JOIN ph ON ph.person_id = p.person_id
