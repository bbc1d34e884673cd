-- Projects and funding per type, with a grand total.
SELECT project_type, count(*) AS projects, sum(funding_total) AS funding_total, sum(funding_cc) AS funding_cc,
  GROUPING(project_type) = 1 AS is_total FROM projects GROUP BY ROLLUP (project_type)
