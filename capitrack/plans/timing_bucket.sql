-- Approval-timing bucket of each current row (fiscal years start in April).
SELECT c.project_id,
  CASE WHEN c.project_id IN (SELECT project_id FROM period_report WHERE period = '2022-23' AND construction_status = 'With Ministry')
         THEN 'With Ministry'
       WHEN c.atp_anticipated_date IS NOT NULL THEN
         'ATP ' || greatest(year(c.atp_anticipated_date - INTERVAL 3 MONTH), 2023)::VARCHAR || '-'
         || lpad(((greatest(year(c.atp_anticipated_date - INTERVAL 3 MONTH), 2023) + 1) % 100)::VARCHAR, 2, '0') || ' FY'
       WHEN c.atp_date IS NOT NULL THEN 'Under Construction'
       ELSE 'Error' END AS timing
FROM period_report c WHERE c.period = '2023-24'
