-- Current rows plus previous rows of projects that did not report this period.
SELECT project_id, period AS source_period, total_funding, construction_status FROM period_report WHERE period = '2023-24'
UNION ALL
SELECT project_id, period, total_funding, construction_status FROM period_report
WHERE period = '2022-23' AND project_id NOT IN (SELECT project_id FROM period_report WHERE period = '2023-24')
