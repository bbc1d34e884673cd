-- Upper-cased names, trimmed addresses.
SELECT name, upper(name) AS name_upper, regexp_replace(email, '^\s+|\s+$', '', 'g') AS email FROM contacts
