-- Child-care totals per board for review-flagged projects, newer report first.
WITH u AS (
  SELECT * FROM period_report WHERE period = '2023-24'
  UNION ALL
  SELECT * FROM period_report
  WHERE period = '2022-23' AND project_id NOT IN (SELECT project_id FROM period_report WHERE period = '2023-24')
), k AS (
  SELECT *, total_funding - cc_funding AS other_part FROM u
  WHERE coalesce(regexp_matches(project_catigory, '(?i)child care')
                 OR (cc_funding IS NOT NULL AND total_funding IS NOT NULL AND cc_funding = total_funding), false)
    AND review_flag = 'y'
)
SELECT board_number, count(DISTINCT project_id) AS projects,
  CASE WHEN count(*) = count(cc_funding) THEN sum(cc_funding) END::DECIMAL(18,2) AS cc_funding,
  CASE WHEN count(*) = count(other_part) THEN sum(other_part) END::DECIMAL(18,2) AS other_funding,
  CASE WHEN count(*) = count(total_funding) THEN sum(total_funding) END::DECIMAL(18,2) AS total_funding
FROM k GROUP BY board_number
