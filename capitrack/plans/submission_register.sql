WITH l AS (
    SELECT path, TRY_CAST(split_part(file, ' - ', 1) AS DECIMAL(6,1)) AS board_number,
           date_trunc('month', TRY_CAST(NULLIF(regexp_extract(path, 'submissions/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE)) AS month
    FROM manifest
    WHERE NOT starts_with(file, '~$') AND ends_with(lower(file), '.xlsx') AND NOT contains(lower(file), 'combined')),
f AS (SELECT l.*, h.error_count IS NOT NULL AS usable FROM l LEFT JOIN form_headers h USING (path)),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM l),
grid AS (
    SELECT b.board_number, m.month, count(f.path) AS files, coalesce(bool_or(f.usable), false) AS usable
    FROM boards b CROSS JOIN months m LEFT JOIN f ON f.board_number = b.board_number AND f.month = m.month GROUP BY ALL),
covered AS (
    SELECT f.board_number, f.month, count(DISTINCT r.project_id) AS projects
    FROM f JOIN form_rows r USING (path) JOIN projects p ON p.project_id = r.project_id WHERE f.usable GROUP BY ALL)
SELECT g.board_number, g.month, CASE WHEN g.usable THEN 'submitted' WHEN g.files > 0 THEN 'unsaved' ELSE 'missing' END AS outcome,
       g.files, coalesce(c.projects, 0) AS projects,
       CAST(datediff('month', (SELECT max(o.month) FROM grid o WHERE o.board_number = g.board_number AND o.month <= g.month AND o.usable), g.month) AS INT) AS months_silent
FROM grid g LEFT JOIN covered c ON c.board_number = g.board_number AND c.month = g.month
