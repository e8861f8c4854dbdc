-- Names equal to another row's name ignoring case and accents, all but the smallest id.
WITH n AS (
  SELECT 'activities' AS table_name, activity_id AS id, activity_name AS name FROM activities
  UNION ALL SELECT 'venues', venue_id, venue_name FROM venues
  UNION ALL SELECT 'artists', person_id, stage_name FROM artists
), r AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, strip_accents(lower(name)) ORDER BY id) AS rn
  FROM n WHERE name IS NOT NULL
)
SELECT table_name, id, name FROM r WHERE rn > 1
