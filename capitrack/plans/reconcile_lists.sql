-- Zero-cost report rows and funded projects that did not report (and are not with the ministry).
WITH cur AS (SELECT * FROM period_report WHERE period = '2023-24'),
zero AS (
  SELECT 'zero_cost' AS kind, project_id, min(board_number) AS board_number
  FROM cur WHERE total_cost = 0 GROUP BY project_id
), missing AS (
  SELECT 'not_reported' AS kind, p.project_id, p.board_number FROM projects p
  WHERE p.funding_total > 0
    AND p.project_id NOT IN (SELECT project_id FROM cur)
    AND p.project_id NOT IN (SELECT project_id FROM period_report
                             WHERE period = '2022-23' AND contains(construction_status, 'With'))
)
SELECT u.kind, u.project_id, b.analyst FROM (SELECT * FROM zero UNION ALL SELECT * FROM missing) u
LEFT JOIN boards b ON b.board_number = u.board_number
