-- Shows in the top three distinct values of mean rating per unit of price.
WITH first_rows AS (
  SELECT person_id, show_id, arg_min_null(rating, seq) AS r0 FROM attendance GROUP BY person_id, show_id
), agg AS (
  SELECT show_id, SUM(CASE WHEN r0 BETWEEN 0 AND 5 THEN r0 END) AS rsum,
         COUNT(CASE WHEN r0 BETWEEN 0 AND 5 THEN r0 END) AS n
  FROM first_rows GROUP BY show_id
), frac AS (
  SELECT s.show_id, s.show_name, CAST(a.rsum * 100 AS HUGEINT) AS num,
         CAST(a.n AS HUGEINT) * CAST(round(s.ticket_price * 100) AS HUGEINT) AS den
  FROM agg a JOIN shows s ON s.show_id = a.show_id WHERE a.n > 0
), keyed AS (
  SELECT *, CASE WHEN den <> 0 THEN CAST(num AS DECIMAL(38,0)) / CAST(den AS DECIMAL(38,0)) END AS approx,
         CASE WHEN den <> 0 THEN num // gcd(num, den) END AS rn,
         CASE WHEN den <> 0 THEN den // gcd(num, den) END AS rd
  FROM frac
), ranked AS (
  SELECT *, DENSE_RANK() OVER (ORDER BY approx DESC NULLS LAST, rn, rd) AS rk FROM keyed
)
SELECT show_id, show_name,
  CASE WHEN den <> 0 THEN sign(num) * sign(den) *
    CAST((2000 * abs(num) + abs(den)) // (2 * abs(den)) AS DECIMAL(38,0)) * 0.001 END AS value_ratio
FROM ranked WHERE rk <= 3
