-- Mailing lists by role pattern.
SELECT 'data' AS list, name, lower(trim(email)) AS email, split_part(name, ' ', 1) AS first_name FROM contacts
WHERE email IS NOT NULL AND regexp_matches(role, '(?i)data') AND NOT regexp_matches(role, '(?i)financial')
UNION ALL
SELECT 'management', name, lower(trim(email)), split_part(name, ' ', 1) FROM contacts
WHERE email IS NOT NULL AND (regexp_matches(role, '(?i)manager') OR regexp_matches(role, '(?i)director'))
