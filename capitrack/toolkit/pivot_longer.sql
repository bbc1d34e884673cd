-- Funding columns as rows, NULLs kept.
SELECT project_id, period, 'lp_funding' AS program, lp_funding AS amount FROM period_report
UNION ALL
SELECT project_id, period, 'cp_funding' AS program, cp_funding AS amount FROM period_report
UNION ALL
SELECT project_id, period, 'fdk_funding' AS program, fdk_funding AS amount FROM period_report
UNION ALL
SELECT project_id, period, 'cc_funding' AS program, cc_funding AS amount FROM period_report
UNION ALL
SELECT project_id, period, 'eo_funding' AS program, eo_funding AS amount FROM period_report
UNION ALL
SELECT project_id, period, 'chr_funding' AS program, chr_funding AS amount FROM period_report
UNION ALL
SELECT project_id, period, 'other_funding' AS program, other_funding AS amount FROM period_report
UNION ALL
SELECT project_id, period, 'total_funding' AS program, total_funding AS amount FROM period_report
