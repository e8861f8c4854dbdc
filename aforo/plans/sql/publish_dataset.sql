-- Row counts of the eight published tables, equal to their inputs.
SELECT 'people' AS table_name, COUNT(*) AS row_count FROM people
UNION ALL SELECT 'phones', COUNT(*) FROM phones
UNION ALL SELECT 'activities', COUNT(*) FROM activities
UNION ALL SELECT 'venues', COUNT(*) FROM venues
UNION ALL SELECT 'shows', COUNT(*) FROM shows
UNION ALL SELECT 'artists', COUNT(*) FROM artists
UNION ALL SELECT 'attendance', COUNT(*) FROM attendance
UNION ALL SELECT 'bookings', COUNT(*) FROM bookings
