-- New period rows from the previous one with fresh funding and blank inputs.
WITH prev AS (
  SELECT * FROM period_report WHERE period = '2022-23'
    AND NOT coalesce(contains(construction_status, 'Cancel'), false)
    AND (opening_date IS NULL OR opening_date > DATE '2022-09-01')
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY construction_date ASC NULLS LAST, board_number, project_name_long ASC NULLS LAST) = 1
)
SELECT r.project_id, r.board_number, r.opening_date, p.funding_total AS total_funding,
  (p.funding_total - p.funding_lp - p.funding_cp - p.funding_fdk - p.funding_cc - p.funding_eo - p.funding_chr)::DECIMAL(18,2) AS other_funding,
  CAST(NULL AS VARCHAR) AS construction_status, CAST(NULL AS DECIMAL(18,2)) AS total_cost
FROM prev r LEFT JOIN projects p ON p.project_id = r.project_id
