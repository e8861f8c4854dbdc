-- Pairs of artists booked together into at least two shows.
WITH pairs AS (
  SELECT DISTINCT b.show_id, b.person_id FROM bookings b
  WHERE b.person_id IN (SELECT person_id FROM artists) AND b.show_id IN (SELECT show_id FROM shows)
)
SELECT x.person_id AS artist_a, y.person_id AS artist_b, COUNT(*) AS shared_shows, MAX(s.show_date) AS last_date
FROM pairs x JOIN pairs y ON x.show_id = y.show_id AND x.person_id < y.person_id
JOIN shows s ON s.show_id = x.show_id
GROUP BY x.person_id, y.person_id HAVING COUNT(*) >= 2
