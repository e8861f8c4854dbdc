-- Shows with at least one percent of all attendance records (distinct seq), with their share.
WITH a AS (SELECT DISTINCT seq, show_id FROM attendance),
c AS (SELECT show_id, COUNT(*) AS n FROM a GROUP BY show_id)
SELECT show_id, n / (SELECT SUM(n) FROM c) AS share FROM c
WHERE n / (SELECT SUM(n) FROM c) >= 0.01
