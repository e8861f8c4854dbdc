-- Rows removed and remaining per table after deleting venues without a positive capacity.
WITH dv AS (SELECT venue_id FROM venues WHERE capacity IS NULL OR capacity <= 0),
ds AS (SELECT show_id FROM shows WHERE venue_id IN (SELECT venue_id FROM dv))
SELECT 'venues' AS table_name, COUNT(*) FILTER (WHERE venue_id IN (SELECT venue_id FROM dv)) AS removed_rows,
       COUNT(*) FILTER (WHERE venue_id IS NULL OR venue_id NOT IN (SELECT venue_id FROM dv)) AS remaining_rows FROM venues
UNION ALL SELECT 'shows', COUNT(*) FILTER (WHERE show_id IN (SELECT show_id FROM ds)),
       COUNT(*) FILTER (WHERE show_id NOT IN (SELECT show_id FROM ds)) FROM shows
UNION ALL SELECT 'attendance', COUNT(*) FILTER (WHERE show_id IN (SELECT show_id FROM ds)),
       COUNT(*) FILTER (WHERE show_id IS NULL OR show_id NOT IN (SELECT show_id FROM ds)) FROM attendance
UNION ALL SELECT 'bookings', COUNT(*) FILTER (WHERE show_id IN (SELECT show_id FROM ds)),
       COUNT(*) FILTER (WHERE show_id IS NULL OR show_id NOT IN (SELECT show_id FROM ds)) FROM bookings
