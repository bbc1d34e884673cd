-- Up to 73 rows per workbook in row order.
SELECT path, seq, project_id, position FROM (SELECT path, seq, project_id, row_number() OVER (PARTITION BY path ORDER BY seq, project_id NULLS LAST) AS position FROM form_rows) r WHERE position <= 73
