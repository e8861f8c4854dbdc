-- Present phone numbers that are not exactly nine digits.
SELECT phone, person_id FROM phones WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{9}')
