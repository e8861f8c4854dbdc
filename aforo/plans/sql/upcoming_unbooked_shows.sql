-- Shows from 2026-06-30 on with no artist booked.
SELECT s.show_id, s.show_name, s.show_date, s.venue_id, CAST(s.show_date - DATE '2026-06-30' AS INTEGER) AS days_ahead
FROM shows s
WHERE s.show_date >= DATE '2026-06-30'
  AND NOT EXISTS (
    SELECT 1 FROM bookings b JOIN artists a ON a.person_id = b.person_id WHERE b.show_id = s.show_id)
