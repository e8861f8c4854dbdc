-- Artists with more booked shows than the mean over every booked person.
WITH pairs AS (SELECT DISTINCT show_id, person_id FROM bookings),
per_person AS (SELECT person_id, COUNT(*) AS show_count FROM pairs GROUP BY person_id)
SELECT a.person_id, a.stage_name, p.show_count
FROM per_person p JOIN artists a ON a.person_id = p.person_id
WHERE p.show_count * (SELECT COUNT(*) FROM per_person) > (SELECT SUM(show_count) FROM per_person)
