-- Rows delivered more than once per feed.
SELECT 'attendance' AS feed, COUNT(*) AS rows, COUNT(DISTINCT seq) AS distinct_seq, COUNT(*) - COUNT(DISTINCT seq) AS redelivered FROM attendance
UNION ALL SELECT 'bookings', COUNT(*), COUNT(DISTINCT seq), COUNT(*) - COUNT(DISTINCT seq) FROM bookings
UNION ALL SELECT 'show_moves', COUNT(*), COUNT(DISTINCT seq), COUNT(*) - COUNT(DISTINCT seq) FROM show_moves
