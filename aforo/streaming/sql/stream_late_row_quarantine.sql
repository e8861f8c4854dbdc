-- Every row once, late when captured more than 48 hours before the latest earlier capture.
WITH a AS (SELECT DISTINCT seq, person_id, show_id, rating, recorded_at FROM attendance),
h AS (SELECT *, MAX(recorded_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM a)
SELECT seq, person_id, show_id, rating, recorded_at, COALESCE(recorded_at < high - INTERVAL 48 HOUR, false) AS late FROM h
