-- Update events for changed official names or locations on the forms.
WITH f AS (
  SELECT * FROM form_basic WHERE project_id IN (SELECT project_id FROM projects)
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY seq ASC NULLS LAST,
    md5(concat_ws(chr(1), path, seq::VARCHAR, project_id, project_name, project_name_official, project_type,
      project_category, location_address, location_city, location_postal_code,
      location_latitude::DECIMAL(38,6)::VARCHAR, location_longitude::DECIMAL(38,6)::VARCHAR, sign_installed,
      date_opening_ceremony, basic_project_info_comments)) ASC) = 1
), s AS (
  SELECT project_id, project_name_official, upper(location_address) AS location_address,
    upper(location_city) AS location_city, replace(upper(location_postal_code), ' ', '') AS location_postal_code,
    location_latitude, location_longitude FROM f
)
SELECT s.project_id, 'Location or Official Name Update' AS event_type, s.project_name_official, s.location_address,
  s.location_city, s.location_postal_code, s.location_latitude, s.location_longitude
FROM s JOIN projects p ON p.project_id = s.project_id
WHERE s.project_name_official IS DISTINCT FROM p.project_name_official
   OR s.location_address IS DISTINCT FROM p.location_address OR s.location_city IS DISTINCT FROM p.location_city
   OR s.location_postal_code IS DISTINCT FROM p.location_postal_code
   OR s.location_latitude IS DISTINCT FROM p.location_latitude
   OR s.location_longitude IS DISTINCT FROM p.location_longitude
