-- An artist keeps the earliest booking per show date and start time.
WITH b AS (SELECT DISTINCT seq, person_id, show_id FROM bookings),
s AS (SELECT show_id, show_date, CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + COALESCE(CAST(NULLIF(split_part(trim(start_time), ':', 3), '') AS INTEGER), 0) END AS start_sec FROM shows),
j AS (
  SELECT b.seq, b.person_id, b.show_id, s.show_date, s.start_sec,
         row_number() OVER (PARTITION BY b.person_id, s.show_date, s.start_sec ORDER BY b.seq) AS rn
  FROM b LEFT JOIN s ON s.show_id = b.show_id
)
SELECT seq, person_id, show_id, start_sec IS NULL OR show_date IS NULL OR rn = 1 AS admitted FROM j
