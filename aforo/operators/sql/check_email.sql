-- Present emails that are not local@domain.tld in ASCII.
SELECT person_id, email FROM people
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
