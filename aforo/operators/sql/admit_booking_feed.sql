-- Bookings admitted in seq order; the first rule each rejected row breaks.
WITH b AS (SELECT DISTINCT seq, person_id, show_id, fee FROM bookings),
s AS (SELECT show_id, show_date, CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + COALESCE(CAST(NULLIF(split_part(trim(start_time), ':', 3), '') AS INTEGER), 0) END AS start_sec FROM shows),
j AS (
  SELECT b.*, s.show_id IS NOT NULL AS show_known, s.show_date, s.start_sec,
         b.person_id IN (SELECT person_id FROM artists) AS artist_known
  FROM b LEFT JOIN s ON s.show_id = b.show_id
), r1 AS (
  SELECT *, CASE
    WHEN fee <= 0 THEN 'positive'
    WHEN abs(fee) >= 1000000 THEN 'type'
    WHEN NOT artist_known OR NOT show_known THEN 'foreign_key' END AS rule
  FROM j
), r2 AS (
  SELECT *, CASE WHEN rule IS NULL AND
    row_number() OVER (PARTITION BY show_id, person_id, rule IS NULL ORDER BY seq) > 1 THEN 'primary_key' ELSE rule END AS rule2
  FROM r1
), r3 AS (
  SELECT *, CASE WHEN rule2 IS NULL AND start_sec IS NOT NULL AND
    row_number() OVER (PARTITION BY person_id, show_date, start_sec, rule2 IS NULL ORDER BY seq) > 1 THEN 'artist_clash' ELSE rule2 END AS rule3
  FROM r2
)
SELECT seq, person_id, show_id, CAST(fee AS DECIMAL(12,2)) AS fee, rule3 AS rule FROM r3
