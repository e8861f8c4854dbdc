-- Ratings captured on a UTC date before the show's date.
SELECT a.seq, a.show_id, a.recorded_at, s.show_date
FROM (SELECT DISTINCT seq, show_id, rating, recorded_at FROM attendance) a JOIN shows s ON s.show_id = a.show_id
WHERE a.rating IS NOT NULL AND CAST(timezone('UTC', a.recorded_at) AS DATE) < s.show_date
