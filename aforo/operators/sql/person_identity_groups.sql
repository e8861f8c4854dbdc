-- People linked by a shared valid phone or the same trimmed, lower-cased email, in chains.
WITH RECURSIVE contacts AS (
  SELECT person_id, 'phone:' || phone AS hub FROM phones
  WHERE regexp_full_match(phone, '[0-9]{9}') AND person_id IN (SELECT person_id FROM people)
  UNION ALL
  SELECT person_id, 'email:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM people
  WHERE email IS NOT NULL AND regexp_replace(email, '^\s+|\s+$', '', 'g') <> ''
), links AS (
  SELECT DISTINCT x.person_id AS a, y.person_id AS b FROM contacts x JOIN contacts y ON x.hub = y.hub
), reach(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
), groups AS (SELECT a AS person_id, MIN(b) AS group_id FROM reach GROUP BY a),
sized AS (SELECT person_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM groups)
SELECT * FROM sized WHERE group_size >= 2
