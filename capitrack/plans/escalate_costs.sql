-- Projected funding: current funding escalated by the reported or prior cost ratio.
WITH alloc AS (
  SELECT period, project_id, tf, tc, share FROM (
    SELECT period, project_id, total_funding::DOUBLE AS tf, total_cost::DOUBLE AS tc,
      CASE WHEN cc_funding IS NULL OR total_funding IS NULL OR total_funding = 0 THEN 0.0
           ELSE cc_funding::DOUBLE / total_funding::DOUBLE END AS share
    FROM period_report WHERE period IN ('2023-24', '2022-23'))
), parts AS (
  SELECT period, project_id, 'cc' AS source, tf * share AS cf, tc * share AS pc FROM alloc
  UNION ALL SELECT period, project_id, 'school', tf * (1 - share), tc * (1 - share) FROM alloc
  UNION ALL SELECT period, project_id, 'total', tf, tc FROM alloc
), summed AS (
  SELECT period, project_id, source, sum(cf) AS cf, sum(pc) AS pc FROM parts GROUP BY period, project_id, source
), ratios AS (
  SELECT *, CASE WHEN cf = 0 THEN 1.0 ELSE pc / cf END AS r FROM summed
), esc AS (
  SELECT c.project_id, c.source, c.cf AS current_funding,
    CASE WHEN c.r IS NULL AND p.r IS NULL THEN 1.0 WHEN p.r IS NULL THEN c.r
         WHEN abs(c.r - 1) < 1.5e-8 THEN p.r ELSE c.r END AS ratio
  FROM ratios c LEFT JOIN ratios p ON p.period = '2022-23' AND p.project_id = c.project_id AND p.source = c.source
  WHERE c.period = '2023-24'
)
SELECT project_id, source, ratio, ratio * current_funding AS projected_funding FROM esc
