-- Missing values the schema declares NOT NULL; one row per (row, column).
SELECT 'phones' AS table_name, CAST(person_id AS VARCHAR) AS row_key, 'phone' AS column_name FROM phones WHERE phone IS NULL
UNION ALL SELECT 'venues', CAST(venue_id AS VARCHAR), 'capacity' FROM venues WHERE capacity IS NULL
UNION ALL SELECT 'venues', CAST(venue_id AS VARCHAR), 'rent' FROM venues WHERE rent IS NULL
UNION ALL SELECT 'shows', CAST(show_id AS VARCHAR), 'show_date' FROM shows WHERE show_date IS NULL
UNION ALL SELECT 'shows', CAST(show_id AS VARCHAR), 'start_time' FROM shows WHERE start_time IS NULL
UNION ALL SELECT 'shows', CAST(show_id AS VARCHAR), 'ticket_price' FROM shows WHERE ticket_price IS NULL
