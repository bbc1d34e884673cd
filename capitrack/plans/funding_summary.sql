-- Current and projected funding by timing bucket and source, with a Total row.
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
), timing AS (
  SELECT c.project_id, min(CASE WHEN c.project_id IN (SELECT project_id FROM period_report WHERE period = '2022-23' AND construction_status = 'With Ministry')
         THEN 'With Ministry'
       WHEN c.atp_anticipated_date IS NOT NULL THEN
         'ATP ' || greatest(year(c.atp_anticipated_date - INTERVAL 3 MONTH), 2023)::VARCHAR || '-'
         || lpad(((greatest(year(c.atp_anticipated_date - INTERVAL 3 MONTH), 2023) + 1) % 100)::VARCHAR, 2, '0') || ' FY'
       WHEN c.atp_date IS NOT NULL THEN 'Under Construction'
       ELSE 'Error' END) AS timing
  FROM period_report c WHERE c.period = '2023-24' GROUP BY c.project_id
), rows_ AS (
  SELECT e.*, t.timing, e.ratio * e.current_funding AS projected_funding FROM esc e JOIN timing t USING (project_id)
), per AS (
  SELECT timing, source, sum(coalesce(current_funding, 0.0)) AS cur, sum(coalesce(projected_funding, 0.0)) AS proj
  FROM rows_ GROUP BY timing, source
  UNION ALL
  SELECT 'Total', source, sum(coalesce(current_funding, 0.0)), sum(coalesce(projected_funding, 0.0))
  FROM rows_ GROUP BY source
), counts AS (
  SELECT timing, count(DISTINCT project_id) AS n FROM rows_ WHERE source = 'total' GROUP BY timing
  UNION ALL SELECT 'Total', count(DISTINCT project_id) FROM rows_ WHERE source = 'total'
)
SELECT per.timing, per.source, CAST(coalesce(counts.n, 0) AS BIGINT) AS projects, per.cur AS current_funding,
  per.proj AS projected_funding, per.proj - per.cur AS difference
FROM per LEFT JOIN counts USING (timing)
