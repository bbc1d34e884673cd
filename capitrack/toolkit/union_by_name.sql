-- Stored and submitted attributes stacked by name.
SELECT 'projects' AS source, project_id, board_number, project_name_official, location_city, NULL::VARCHAR AS path, NULL::VARCHAR AS sign_installed FROM projects
UNION ALL
SELECT 'form_basic', project_id, NULL, project_name_official, location_city, path, sign_installed FROM form_basic
