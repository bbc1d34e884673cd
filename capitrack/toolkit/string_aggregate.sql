-- Project IDs per workbook in row order; NULL when one is missing.
SELECT path, count(*) AS rows, CASE WHEN count(*) FILTER (WHERE project_id IS NULL) = 0 THEN string_agg(project_id, ', ' ORDER BY seq) END AS project_ids
FROM form_rows GROUP BY path
