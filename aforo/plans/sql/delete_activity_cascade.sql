-- Rows removed and remaining per table after deleting activities without a usable name.
WITH da AS (SELECT activity_id FROM activities
            WHERE activity_name IS NULL OR regexp_replace(activity_name, '^\s+|\s+$', '', 'g') = ''),
ds AS (SELECT show_id FROM shows WHERE activity_id IN (SELECT activity_id FROM da))
SELECT 'activities' AS table_name, COUNT(*) FILTER (WHERE activity_id IN (SELECT activity_id FROM da)) AS removed_rows,
       COUNT(*) FILTER (WHERE activity_id NOT IN (SELECT activity_id FROM da)) AS remaining_rows FROM activities
UNION ALL SELECT 'shows', COUNT(*) FILTER (WHERE show_id IN (SELECT show_id FROM ds)),
       COUNT(*) FILTER (WHERE show_id NOT IN (SELECT show_id FROM ds)) FROM shows
UNION ALL SELECT 'attendance', COUNT(*) FILTER (WHERE show_id IN (SELECT show_id FROM ds)),
       COUNT(*) FILTER (WHERE show_id IS NULL OR show_id NOT IN (SELECT show_id FROM ds)) FROM attendance
UNION ALL SELECT 'bookings', COUNT(*) FILTER (WHERE show_id IN (SELECT show_id FROM ds)),
       COUNT(*) FILTER (WHERE show_id IS NULL OR show_id NOT IN (SELECT show_id FROM ds)) FROM bookings
