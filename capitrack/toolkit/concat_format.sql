-- Board label and project title.
SELECT project_id, regexp_replace(board_number::VARCHAR, '\.0$', '') || ' - ' || board_name AS board_label, project_name || ' (' || project_type || ')' AS title FROM projects
