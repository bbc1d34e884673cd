-- Per board and project type; board number and name shown where the name changes.
WITH s AS (SELECT board_number, project_type, min(board_name) AS board_name, count(*) AS projects, sum(funding_total) AS funding_total FROM projects GROUP BY board_number, project_type)
SELECT board_number AS board, project_type, CASE WHEN coalesce(lag(board_name) OVER w = board_name, false) THEN NULL ELSE board_number END AS board_number,
  CASE WHEN coalesce(lag(board_name) OVER w = board_name, false) THEN NULL ELSE board_name END AS board_name, projects, funding_total
FROM s WINDOW w AS (PARTITION BY board_number ORDER BY project_type ASC NULLS LAST)
