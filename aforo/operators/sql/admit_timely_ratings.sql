-- Ratings for shows dated after 2026-06-30.
SELECT a.seq, a.show_id, s.show_date, a.rating
FROM (SELECT DISTINCT seq, show_id, rating FROM attendance) a JOIN shows s ON s.show_id = a.show_id
WHERE a.rating IS NOT NULL AND s.show_date > DATE '2026-06-30'
