-- Funding and remaining per program.
SELECT project_id, period, 'fdk' AS program, fdk_funding AS funding, fdk_remaining AS remaining FROM period_report
UNION ALL
SELECT project_id, period, 'cc' AS program, cc_funding AS funding, cc_remaining AS remaining FROM period_report
UNION ALL
SELECT project_id, period, 'eo' AS program, eo_funding AS funding, eo_remaining AS remaining FROM period_report
UNION ALL
SELECT project_id, period, 'other' AS program, other_funding AS funding, other_remaining AS remaining FROM period_report
