-- Prior allocations of projects that did not report this period, NULL as 0.
WITH r AS (
  SELECT project_id, total_funding::DOUBLE AS tf, total_cost::DOUBLE AS tc,
    CASE WHEN cc_funding IS NULL OR total_funding IS NULL OR total_funding = 0 THEN 0.0
         ELSE cc_funding::DOUBLE / total_funding::DOUBLE END AS share
  FROM period_report WHERE period = '2022-23'
    AND project_id NOT IN (SELECT project_id FROM period_report WHERE period = '2023-24')
), a AS (
  SELECT project_id, 'cc' AS source, tf * share AS cf, tc * share AS pc FROM r
  UNION ALL SELECT project_id, 'school', tf * (1 - share), tc * (1 - share) FROM r
  UNION ALL SELECT project_id, 'total', tf, tc FROM r
)
SELECT project_id, source, sum(coalesce(cf, 0.0)) AS current_funding, sum(coalesce(pc, 0.0)) AS projected_cost
FROM a GROUP BY project_id, source
