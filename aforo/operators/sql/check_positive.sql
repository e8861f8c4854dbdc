-- Capacities and fees that are zero or negative.
SELECT 'venues' AS table_name, CAST(venue_id AS VARCHAR) AS row_key, CAST(capacity AS DECIMAL(12,2)) AS value
FROM venues WHERE capacity <= 0
UNION ALL
SELECT 'bookings', CAST(seq AS VARCHAR), CAST(fee AS DECIMAL(12,2))
FROM (SELECT DISTINCT seq, fee FROM bookings) WHERE fee <= 0
