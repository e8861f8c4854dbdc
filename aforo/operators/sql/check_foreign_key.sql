-- Every non-null reference to a missing parent row.
WITH a AS (SELECT DISTINCT seq, person_id, show_id FROM attendance),
b AS (SELECT DISTINCT seq, person_id, show_id FROM bookings),
m AS (SELECT DISTINCT seq, show_id, new_venue_id FROM show_moves)
SELECT 'phones' AS table_name, phone AS row_key, 'person_id' AS column_name, person_id AS missing_id FROM phones
  WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL SELECT 'artists', CAST(person_id AS VARCHAR), 'person_id', person_id FROM artists
  WHERE person_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL SELECT 'attendance', CAST(seq AS VARCHAR), 'person_id', person_id FROM a
  WHERE person_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
UNION ALL SELECT 'bookings', CAST(seq AS VARCHAR), 'person_id', person_id FROM b
  WHERE person_id NOT IN (SELECT person_id FROM artists WHERE person_id IS NOT NULL)
UNION ALL SELECT 'shows', CAST(show_id AS VARCHAR), 'venue_id', venue_id FROM shows
  WHERE venue_id NOT IN (SELECT venue_id FROM venues WHERE venue_id IS NOT NULL)
UNION ALL SELECT 'show_moves', CAST(seq AS VARCHAR), 'new_venue_id', new_venue_id FROM m
  WHERE new_venue_id NOT IN (SELECT venue_id FROM venues WHERE venue_id IS NOT NULL)
UNION ALL SELECT 'shows', CAST(show_id AS VARCHAR), 'activity_id', activity_id FROM shows
  WHERE activity_id NOT IN (SELECT activity_id FROM activities WHERE activity_id IS NOT NULL)
UNION ALL SELECT 'attendance', CAST(seq AS VARCHAR), 'show_id', show_id FROM a
  WHERE show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL)
UNION ALL SELECT 'bookings', CAST(seq AS VARCHAR), 'show_id', show_id FROM b
  WHERE show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL)
UNION ALL SELECT 'show_moves', CAST(seq AS VARCHAR), 'show_id', show_id FROM m
  WHERE show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL)
