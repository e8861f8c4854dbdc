-- Per show, the earliest rows up to the venue's capacity are admitted.
WITH a AS (SELECT DISTINCT seq, show_id FROM attendance),
j AS (
  SELECT a.seq, a.show_id, v.capacity,
         row_number() OVER (PARTITION BY a.show_id ORDER BY a.seq) AS rn
  FROM a LEFT JOIN shows s ON s.show_id = a.show_id LEFT JOIN venues v ON v.venue_id = s.venue_id
)
SELECT seq, show_id, capacity IS NULL OR rn <= greatest(capacity, 0) AS admitted FROM j
