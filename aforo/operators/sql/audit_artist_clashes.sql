-- Artists holding two or more shows at one date and start time.
WITH p AS (SELECT DISTINCT show_id, person_id FROM bookings),
s AS (SELECT show_id, show_date, CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + COALESCE(CAST(NULLIF(split_part(trim(start_time), ':', 3), '') AS INTEGER), 0) END AS start_sec FROM shows)
SELECT p.person_id, s.show_date, s.start_sec, COUNT(DISTINCT p.show_id) AS show_count
FROM p JOIN s ON s.show_id = p.show_id WHERE s.start_sec IS NOT NULL
GROUP BY p.person_id, s.show_date, s.start_sec HAVING COUNT(DISTINCT p.show_id) >= 2
