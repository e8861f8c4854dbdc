-- Each requested move judged against the new venue's capacity and the current audience.
WITH m AS (SELECT DISTINCT seq, show_id, new_venue_id FROM show_moves),
aud AS (SELECT show_id, COUNT(DISTINCT person_id) AS attendees FROM attendance GROUP BY show_id)
SELECT m.seq, m.show_id, COALESCE(aud.attendees, 0) AS attendees, v.capacity,
  NOT COALESCE(s.venue_id IS NOT NULL AND m.new_venue_id IS NOT NULL AND s.venue_id <> m.new_venue_id
      AND v.capacity IS NOT NULL AND COALESCE(aud.attendees, 0) > v.capacity, FALSE) AS admitted
FROM m JOIN shows s ON s.show_id = m.show_id
LEFT JOIN venues v ON v.venue_id = m.new_venue_id
LEFT JOIN aud ON aud.show_id = m.show_id
