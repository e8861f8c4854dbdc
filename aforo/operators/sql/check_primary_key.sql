-- Missing or repeated keys of attendance, bookings and phones.
WITH a AS (SELECT DISTINCT seq, person_id, show_id FROM attendance),
b AS (SELECT DISTINCT seq, person_id, show_id FROM bookings),
ar AS (SELECT *, row_number() OVER (PARTITION BY person_id, show_id ORDER BY seq) AS rn FROM a
       WHERE person_id IS NOT NULL AND show_id IS NOT NULL),
br AS (SELECT *, row_number() OVER (PARTITION BY person_id, show_id ORDER BY seq) AS rn FROM b
       WHERE person_id IS NOT NULL AND show_id IS NOT NULL),
pr AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY person_id NULLS LAST) AS rn FROM phones
       WHERE phone IS NOT NULL)
SELECT 'attendance' AS table_name, CAST(seq AS VARCHAR) AS row_key, person_id, 'null' AS reason FROM a
  WHERE person_id IS NULL OR show_id IS NULL
UNION ALL SELECT 'attendance', CAST(seq AS VARCHAR), person_id, 'repeat' FROM ar WHERE rn > 1
UNION ALL SELECT 'bookings', CAST(seq AS VARCHAR), person_id, 'null' FROM b WHERE person_id IS NULL OR show_id IS NULL
UNION ALL SELECT 'bookings', CAST(seq AS VARCHAR), person_id, 'repeat' FROM br WHERE rn > 1
UNION ALL SELECT 'phones', phone, person_id, 'null' FROM phones WHERE phone IS NULL
UNION ALL SELECT 'phones', phone, person_id, 'repeat' FROM pr WHERE rn > 1
