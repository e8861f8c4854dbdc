-- Visitors credited to the last promotion that had started on their first day.
WITH pairs AS (
  SELECT person_id, show_id, CAST(min(recorded_at) AS DATE) AS day FROM attendance GROUP BY ALL
), credited AS (
  SELECT (SELECT p.promotion_id FROM promotions p WHERE p.show_id = v.show_id AND p.starts_on <= v.day
          ORDER BY p.starts_on DESC, p.promotion_id LIMIT 1) AS promotion_id
  FROM pairs v
), counted AS (SELECT promotion_id, count(*) AS visitors FROM credited GROUP BY ALL)
SELECT p.promotion_id, p.show_id, coalesce(c.visitors, 0) AS visitors,
  CAST(coalesce(c.visitors, 0) * s.ticket_price AS DECIMAL(22, 2)) AS revenue,
  CASE WHEN c.visitors > 0 AND p.spend >= 0
    THEN CAST((CAST(p.spend * 200 AS BIGINT) + c.visitors) // (2 * c.visitors) / 100.0 AS DECIMAL(12, 2)) END AS cost_per_visitor
FROM promotions p LEFT JOIN counted c USING (promotion_id) LEFT JOIN shows s USING (show_id)
