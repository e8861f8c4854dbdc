-- Every (catalog row, rule broken); key rules judged only among rows breaking nothing else.
WITH p AS (
  SELECT person_id, list_filter([
    CASE WHEN length(first_name) > 40 OR length(surname1) > 40 OR length(surname2) > 40 OR length(email) > 50 THEN 'type' END,
    CASE WHEN email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN 'email' END
  ], lambda x: x IS NOT NULL) AS rules FROM people
), wp AS (SELECT person_id FROM p WHERE len(rules) = 0),
ph AS (
  SELECT row_number() OVER () AS rid, phone, person_id, list_filter([
    CASE WHEN length(phone) > 9 THEN 'type' END,
    CASE WHEN phone IS NULL THEN 'not_null' END,
    CASE WHEN phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{9}') THEN 'phone' END,
    CASE WHEN person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM wp) THEN 'foreign_key' END
  ], lambda x: x IS NOT NULL) AS rules FROM phones
), phk AS (
  SELECT phone, row_number() OVER (PARTITION BY phone ORDER BY person_id NULLS LAST) AS rn FROM ph WHERE len(rules) = 0
), ac AS (
  SELECT activity_id, activity_name, list_filter([
    CASE WHEN length(activity_name) > 80 OR length(activity_type) > 40 THEN 'type' END
  ], lambda x: x IS NOT NULL) AS rules FROM activities
), acu AS (
  SELECT activity_id, row_number() OVER (PARTITION BY strip_accents(lower(activity_name)) ORDER BY activity_id) AS rn
  FROM ac WHERE len(rules) = 0 AND activity_name IS NOT NULL
), wa AS (SELECT activity_id FROM ac WHERE len(rules) = 0 AND activity_id NOT IN (SELECT activity_id FROM acu WHERE rn > 1)),
ve AS (
  SELECT venue_id, venue_name, list_filter([
    CASE WHEN length(venue_name) > 40 OR length(address) > 50 OR length(locality) > 30 OR length(features) > 100
         OR abs(rent) >= 1000000 THEN 'type' END,
    CASE WHEN capacity IS NULL OR rent IS NULL THEN 'not_null' END,
    CASE WHEN capacity <= 0 THEN 'positive' END
  ], lambda x: x IS NOT NULL) AS rules FROM venues
), veu AS (
  SELECT venue_id, row_number() OVER (PARTITION BY strip_accents(lower(venue_name)) ORDER BY venue_id) AS rn
  FROM ve WHERE len(rules) = 0 AND venue_name IS NOT NULL
), wv AS (SELECT venue_id FROM ve WHERE len(rules) = 0 AND venue_id NOT IN (SELECT venue_id FROM veu WHERE rn > 1)),
ar AS (
  SELECT person_id, stage_name, list_filter([
    CASE WHEN length(stage_name) > 30 OR length(bio) > 100 THEN 'type' END,
    CASE WHEN person_id NOT IN (SELECT person_id FROM wp) THEN 'foreign_key' END
  ], lambda x: x IS NOT NULL) AS rules FROM artists
), aru AS (
  SELECT person_id, row_number() OVER (PARTITION BY strip_accents(lower(stage_name)) ORDER BY person_id) AS rn
  FROM ar WHERE len(rules) = 0 AND stage_name IS NOT NULL
), sh AS (
  SELECT show_id, venue_id, show_date, CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + COALESCE(CAST(NULLIF(split_part(trim(start_time), ':', 3), '') AS INTEGER), 0) END AS start_sec, list_filter([
    CASE WHEN length(show_name) > 80 OR length(description) > 100 OR abs(ticket_price) >= 10000
         OR (start_time IS NOT NULL AND (CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + COALESCE(CAST(NULLIF(split_part(trim(start_time), ':', 3), '') AS INTEGER), 0) END) IS NULL) THEN 'type' END,
    CASE WHEN show_date IS NULL OR start_time IS NULL OR ticket_price IS NULL THEN 'not_null' END,
    CASE WHEN (venue_id IS NOT NULL AND venue_id NOT IN (SELECT venue_id FROM wv))
           OR (activity_id IS NOT NULL AND activity_id NOT IN (SELECT activity_id FROM wa)) THEN 'foreign_key' END
  ], lambda x: x IS NOT NULL) AS rules FROM shows
), shs AS (
  SELECT show_id, row_number() OVER (PARTITION BY venue_id, show_date, start_sec ORDER BY show_id) AS rn
  FROM sh WHERE len(rules) = 0 AND venue_id IS NOT NULL AND start_sec IS NOT NULL
)
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, UNNEST(rules) AS rule FROM p
UNION ALL SELECT 'phones', phone, UNNEST(rules) FROM ph
UNION ALL SELECT 'phones', phone, 'primary_key' FROM phk WHERE rn > 1
UNION ALL SELECT 'activities', CAST(activity_id AS VARCHAR), UNNEST(rules) FROM ac
UNION ALL SELECT 'activities', CAST(activity_id AS VARCHAR), 'unique' FROM acu WHERE rn > 1
UNION ALL SELECT 'venues', CAST(venue_id AS VARCHAR), UNNEST(rules) FROM ve
UNION ALL SELECT 'venues', CAST(venue_id AS VARCHAR), 'unique' FROM veu WHERE rn > 1
UNION ALL SELECT 'artists', CAST(person_id AS VARCHAR), UNNEST(rules) FROM ar
UNION ALL SELECT 'artists', CAST(person_id AS VARCHAR), 'unique' FROM aru WHERE rn > 1
UNION ALL SELECT 'shows', CAST(show_id AS VARCHAR), UNNEST(rules) FROM sh
UNION ALL SELECT 'shows', CAST(show_id AS VARCHAR), 'venue_slot' FROM shs WHERE rn > 1
