-- Shows taking a venue, date and start time already held by a show with a smaller id.
WITH s AS (SELECT show_id, venue_id, show_date, CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + COALESCE(CAST(NULLIF(split_part(trim(start_time), ':', 3), '') AS INTEGER), 0) END AS start_sec FROM shows),
r AS (SELECT *, row_number() OVER (PARTITION BY venue_id, show_date, start_sec ORDER BY show_id) AS rn
      FROM s WHERE venue_id IS NOT NULL AND start_sec IS NOT NULL)
SELECT show_id, venue_id, show_date, start_sec FROM r WHERE rn > 1
