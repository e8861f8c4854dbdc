-- Rows removed and remaining per table after erasing the requested people.
WITH dp AS (SELECT person_id FROM people WHERE person_id IN (SELECT person_id FROM erasures)),
da AS (SELECT person_id FROM artists WHERE person_id IN (SELECT person_id FROM dp))
SELECT 'people' AS table_name, COUNT(*) FILTER (WHERE person_id IN (SELECT person_id FROM dp)) AS removed_rows,
       COUNT(*) FILTER (WHERE person_id NOT IN (SELECT person_id FROM dp)) AS remaining_rows FROM people
UNION ALL SELECT 'phones', COUNT(*) FILTER (WHERE person_id IN (SELECT person_id FROM dp)),
       COUNT(*) FILTER (WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM dp)) FROM phones
UNION ALL SELECT 'artists', COUNT(*) FILTER (WHERE person_id IN (SELECT person_id FROM dp)),
       COUNT(*) FILTER (WHERE person_id NOT IN (SELECT person_id FROM dp)) FROM artists
UNION ALL SELECT 'attendance', COUNT(*) FILTER (WHERE person_id IN (SELECT person_id FROM dp)),
       COUNT(*) FILTER (WHERE person_id NOT IN (SELECT person_id FROM dp)) FROM attendance
UNION ALL SELECT 'bookings', COUNT(*) FILTER (WHERE person_id IN (SELECT person_id FROM da)),
       COUNT(*) FILTER (WHERE person_id NOT IN (SELECT person_id FROM da)) FROM bookings
