-- Attendees registered per show and day before its date, and until then.
WITH p AS (
  SELECT a.person_id, a.show_id, MIN(a.recorded_at) AS first FROM attendance a GROUP BY a.person_id, a.show_id
), d AS (
  SELECT p.show_id, CAST(datediff('day', CAST(p.first AS DATE), s.show_date) AS INTEGER) AS days_before
  FROM p JOIN shows s ON s.show_id = p.show_id
), kept AS (SELECT show_id, days_before, COUNT(*) AS sold FROM d WHERE days_before >= 0 GROUP BY 1, 2)
SELECT x.show_id, x.days_before, x.sold,
  CAST((SELECT SUM(y.sold) FROM kept y WHERE y.show_id = x.show_id AND y.days_before >= x.days_before) AS BIGINT) AS sold_to_date,
  (SELECT SUM(y.sold) FROM kept y WHERE y.show_id = x.show_id AND y.days_before >= x.days_before)
    / (SELECT SUM(y.sold) FROM kept y WHERE y.show_id = x.show_id) AS share
FROM kept x
