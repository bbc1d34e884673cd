-- Basic information after the cleanup steps.
SELECT path, seq, project_id, upper(regexp_replace(location_city, '^\s+|\s+$', '', 'g')) AS location_city, regexp_replace(upper(location_postal_code), '\s+', '', 'g') AS location_postal_code,
  CASE WHEN lower(regexp_replace(sign_installed, '^\s+|\s+$', '', 'g')) = 'yes' THEN 'Yes' WHEN lower(regexp_replace(sign_installed, '^\s+|\s+$', '', 'g')) = 'no' THEN 'No' ELSE regexp_replace(sign_installed, '^\s+|\s+$', '', 'g') END AS sign_installed FROM form_basic
