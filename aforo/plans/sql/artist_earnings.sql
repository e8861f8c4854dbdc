-- Per booked artist: bookings, total and top fee, first and last show date.
WITH bf AS (
  SELECT show_id, person_id, arg_min_null(fee, seq) AS f0 FROM bookings GROUP BY show_id, person_id
)
SELECT a.person_id, a.stage_name, COUNT(*) AS bookings,
       SUM(CASE WHEN f0 > 0 THEN f0 END) AS total_fee, MAX(CASE WHEN f0 > 0 THEN f0 END) AS max_fee,
       MIN(s.show_date) AS first_show_date, MAX(s.show_date) AS last_show_date
FROM bf JOIN artists a ON a.person_id = bf.person_id JOIN shows s ON s.show_id = bf.show_id
GROUP BY a.person_id, a.stage_name
