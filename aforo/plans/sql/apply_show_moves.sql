-- Each requested venue change with the first rule it breaks, in seq order.
WITH m AS (SELECT DISTINCT seq, show_id, new_venue_id FROM show_moves),
s AS (SELECT show_id, venue_id, show_date, CASE WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + COALESCE(CAST(NULLIF(split_part(trim(start_time), ':', 3), '') AS INTEGER), 0) END AS start_sec FROM shows),
aud AS (SELECT show_id, COUNT(DISTINCT person_id) AS audience FROM attendance GROUP BY show_id),
j AS (
  SELECT m.seq, m.show_id, s.venue_id AS old_venue_id, m.new_venue_id, s.show_date, s.start_sec,
    s.show_id IS NOT NULL AS show_known, v.venue_id IS NOT NULL AS target_known, v.capacity,
    COALESCE(aud.audience, 0) AS audience,
    row_number() OVER (PARTITION BY m.show_id ORDER BY m.seq) AS nth,
    EXISTS (SELECT 1 FROM s o WHERE o.venue_id = m.new_venue_id AND o.show_date = s.show_date
            AND o.start_sec = s.start_sec AND o.show_id <> m.show_id) AS slot_held
  FROM m LEFT JOIN s ON s.show_id = m.show_id
  LEFT JOIN venues v ON v.venue_id = m.new_venue_id
  LEFT JOIN aud ON aud.show_id = m.show_id
), r1 AS (
  SELECT *, CASE
    WHEN nth > 1 THEN 'repeat'
    WHEN NOT show_known OR (new_venue_id IS NOT NULL AND NOT target_known) THEN 'foreign_key'
    WHEN old_venue_id IS NOT NULL AND new_venue_id IS NOT NULL AND old_venue_id <> new_venue_id
         AND capacity IS NOT NULL AND audience > capacity THEN 'capacity'
    WHEN new_venue_id IS NOT NULL AND start_sec IS NOT NULL AND slot_held THEN 'venue_slot' END AS rule
  FROM j
), r2 AS (
  SELECT *, CASE WHEN rule IS NULL AND new_venue_id IS NOT NULL AND start_sec IS NOT NULL AND
    row_number() OVER (PARTITION BY new_venue_id, show_date, start_sec, rule IS NULL ORDER BY seq) > 1
    THEN 'venue_slot' ELSE rule END AS rule2
  FROM r1
)
SELECT seq, show_id, old_venue_id, new_venue_id, rule2 AS rule FROM r2 ORDER BY seq
