-- Per venue and month: shows, ticket revenue, rent charged once per show, and coverage.
WITH att AS (SELECT show_id, COUNT(DISTINCT person_id) AS attendees FROM attendance GROUP BY show_id),
m AS (
  SELECT v.venue_id, v.venue_name, CAST(date_trunc('month', s.show_date) AS DATE) AS month, COUNT(*) AS shows,
         COALESCE(SUM(COALESCE(a.attendees, 0) * s.ticket_price), 0) AS revenue, SUM(v.rent) AS rent_charged
  FROM shows s JOIN venues v ON v.venue_id = s.venue_id LEFT JOIN att a ON a.show_id = s.show_id
  GROUP BY v.venue_id, v.venue_name, CAST(date_trunc('month', s.show_date) AS DATE)
), c AS (SELECT *, CAST(round(revenue * 100) AS HUGEINT) AS rc, CAST(round(rent_charged * 100) AS HUGEINT) AS kc FROM m)
SELECT venue_id, venue_name, month, shows, revenue, rent_charged,
  CASE WHEN kc <> 0 THEN sign(rc) * sign(kc) *
    CAST((200 * abs(rc) + abs(kc)) // (2 * abs(kc)) AS DECIMAL(38,0)) * 0.01 END AS coverage
FROM c
