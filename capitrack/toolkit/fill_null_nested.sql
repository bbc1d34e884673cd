-- Versions per project, at least one.
SELECT p.project_id, greatest(count(c.project_id), 1) AS versions FROM projects p LEFT JOIN commitments c ON c.project_id = p.project_id GROUP BY p.project_id
