-- Per artist and quarter: bookings, bookings with a known fee, and the rounded mean known fee.
WITH f AS (
  SELECT show_id, person_id, arg_min_null(fee, seq) AS f0 FROM bookings GROUP BY show_id, person_id
), p AS (
  SELECT f.person_id, CAST(date_trunc('quarter', s.show_date) AS DATE) AS quarter,
         CASE WHEN f0 > 0 THEN CAST(round(f0 * 100) AS BIGINT) END AS cents
  FROM f JOIN shows s ON s.show_id = f.show_id
  WHERE f.person_id IN (SELECT person_id FROM artists)
)
SELECT person_id, quarter, COUNT(*) AS bookings, COUNT(cents) AS known_fees,
  CASE WHEN COUNT(cents) > 0 THEN
    CAST((2 * SUM(cents) + COUNT(cents)) // (2 * COUNT(cents)) AS DECIMAL(38,0)) * 0.01 END AS mean_fee
FROM p GROUP BY person_id, quarter
