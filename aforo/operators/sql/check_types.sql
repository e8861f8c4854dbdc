-- Values too long or too wide for their declared type; one row per (row, column).
WITH b AS (SELECT DISTINCT ON (seq) * FROM bookings ORDER BY seq)
SELECT 'people' AS table_name, CAST(person_id AS VARCHAR) AS row_key, c AS column_name FROM (
  SELECT person_id, UNNEST([CASE WHEN length(first_name) > 40 THEN 'first_name' END,
    CASE WHEN length(surname1) > 40 THEN 'surname1' END, CASE WHEN length(surname2) > 40 THEN 'surname2' END,
    CASE WHEN length(email) > 50 THEN 'email' END]) AS c FROM people) WHERE c IS NOT NULL
UNION ALL
SELECT 'phones', phone, 'phone' FROM phones WHERE length(phone) > 9
UNION ALL
SELECT 'activities', CAST(activity_id AS VARCHAR), c FROM (
  SELECT activity_id, UNNEST([CASE WHEN length(activity_name) > 80 THEN 'activity_name' END,
    CASE WHEN length(activity_type) > 40 THEN 'activity_type' END]) AS c FROM activities) WHERE c IS NOT NULL
UNION ALL
SELECT 'venues', CAST(venue_id AS VARCHAR), c FROM (
  SELECT venue_id, UNNEST([CASE WHEN length(venue_name) > 40 THEN 'venue_name' END,
    CASE WHEN length(address) > 50 THEN 'address' END, CASE WHEN length(locality) > 30 THEN 'locality' END,
    CASE WHEN length(features) > 100 THEN 'features' END,
    CASE WHEN abs(rent) >= 1000000 THEN 'rent' END]) AS c FROM venues) WHERE c IS NOT NULL
UNION ALL
SELECT 'shows', CAST(show_id AS VARCHAR), c FROM (
  SELECT show_id, UNNEST([CASE WHEN length(show_name) > 80 THEN 'show_name' END,
    CASE WHEN length(description) > 100 THEN 'description' END,
    CASE WHEN abs(ticket_price) >= 10000 THEN 'ticket_price' END,
    CASE WHEN start_time IS NOT NULL AND (CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + COALESCE(CAST(NULLIF(split_part(trim(start_time), ':', 3), '') AS INTEGER), 0) END) IS NULL THEN 'start_time' END]) AS c FROM shows) WHERE c IS NOT NULL
UNION ALL
SELECT 'artists', CAST(person_id AS VARCHAR), c FROM (
  SELECT person_id, UNNEST([CASE WHEN length(stage_name) > 30 THEN 'stage_name' END,
    CASE WHEN length(bio) > 100 THEN 'bio' END]) AS c FROM artists) WHERE c IS NOT NULL
UNION ALL
SELECT 'bookings', CAST(seq AS VARCHAR), 'fee' FROM b WHERE abs(fee) >= 1000000
