-- Ratings from 0 to 5 per UTC day of capture, late rows left out, with the rounded mean.
WITH a AS (SELECT DISTINCT seq, rating, recorded_at FROM attendance),
h AS (SELECT *, MAX(recorded_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM a),
k AS (SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, rating FROM h
      WHERE (high IS NULL OR recorded_at >= high - INTERVAL 48 HOUR) AND rating BETWEEN 0 AND 5)
SELECT day, COUNT(*) AS ratings,
       CAST((200 * SUM(rating) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(18,0)) * 0.01 AS avg_rating
FROM k GROUP BY day
