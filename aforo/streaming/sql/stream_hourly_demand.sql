-- Records and rated records per show and UTC hour of capture, late rows left out.
WITH a AS (SELECT DISTINCT seq, show_id, rating, recorded_at FROM attendance),
h AS (SELECT *, MAX(recorded_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM a)
SELECT show_id, CAST(date_trunc('hour', timezone('UTC', recorded_at)) AS TIMESTAMP) AS hour, COUNT(*) AS records, COUNT(rating) AS rated
FROM h WHERE high IS NULL OR recorded_at >= high - INTERVAL 48 HOUR
GROUP BY 1, 2
