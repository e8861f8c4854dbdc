-- One record per person who asks to be erased; lists are empty, not null, without rows.
WITH a AS (
  SELECT person_id, list({'seq': seq, 'show_id': show_id, 'show_name': show_name, 'show_date': show_date, 'rating': rating,
    'recorded_at': recorded_at} ORDER BY seq) AS rows
  FROM (SELECT DISTINCT * FROM attendance) LEFT JOIN shows USING (show_id) GROUP BY ALL
), b AS (
  SELECT person_id, list({'seq': seq, 'show_id': show_id, 'show_name': show_name, 'show_date': show_date, 'fee': fee,
    'recorded_at': recorded_at} ORDER BY seq) AS rows
  FROM (SELECT DISTINCT * FROM bookings) LEFT JOIN shows USING (show_id) GROUP BY ALL
), h AS (SELECT person_id, list(DISTINCT phone ORDER BY phone) AS phones FROM phones WHERE phone IS NOT NULL GROUP BY ALL)
SELECT p.person_id, first_name, surname1, surname2, email, coalesce(phones, []) AS phones, stage_name, bio,
  coalesce(a.rows, []) AS attendance, coalesce(b.rows, []) AS bookings
FROM people p LEFT JOIN h USING (person_id) LEFT JOIN artists USING (person_id)
  LEFT JOIN a USING (person_id) LEFT JOIN b USING (person_id)
WHERE person_id IN (SELECT person_id FROM erasures)
