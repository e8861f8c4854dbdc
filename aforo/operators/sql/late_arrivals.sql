-- Rows captured more than an hour before the latest capture time already seen.
WITH a AS (SELECT DISTINCT seq, recorded_at FROM attendance),
h AS (SELECT seq, recorded_at, MAX(recorded_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM a)
SELECT seq, recorded_at, epoch_us(high) - epoch_us(recorded_at) AS lateness_us
FROM h WHERE recorded_at < high - INTERVAL 1 HOUR
