-- Basic rows of known projects.
SELECT project_id, path, seq FROM form_basic WHERE project_id IN (SELECT project_id FROM projects)
