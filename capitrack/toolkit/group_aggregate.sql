-- Per board: projects, funding, strict child-care funding, latest ATP, first project by original date.
SELECT board_number, count(*) AS projects, sum(funding_total) AS funding_total,
  CASE WHEN count(*) FILTER (WHERE funding_cc IS NULL) = 0 THEN sum(funding_cc) END AS funding_cc,
  max(date_atp) AS latest_atp, first(project_id ORDER BY date_ori ASC NULLS LAST, project_id ASC) AS first_project
FROM projects GROUP BY board_number
