-- Project locations trimmed and upper-cased.
SELECT project_id, upper(regexp_replace(location_address, '^\s+|\s+$', '', 'g')) AS location_address, upper(regexp_replace(location_city, '^\s+|\s+$', '', 'g')) AS location_city, upper(regexp_replace(location_postal_code, '^\s+|\s+$', '', 'g')) AS location_postal_code FROM projects
