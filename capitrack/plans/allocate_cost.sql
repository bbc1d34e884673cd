-- cc, school and total parts of each current row by the child-care share of funding.
WITH r AS (
  SELECT project_id, total_funding::DOUBLE AS tf, total_cost::DOUBLE AS tc,
    CASE WHEN cc_funding IS NULL OR total_funding IS NULL OR total_funding = 0 THEN 0.0
         ELSE cc_funding::DOUBLE / total_funding::DOUBLE END AS share
  FROM period_report WHERE period = '2023-24'
)
SELECT project_id, 'cc' AS source, share, tf * share AS current_funding, tc * share AS projected_cost FROM r
UNION ALL SELECT project_id, 'school', share, tf * (1 - share), tc * (1 - share) FROM r
UNION ALL SELECT project_id, 'total', share, tf, tc FROM r
