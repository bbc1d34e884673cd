-- Buckets whose funding less remaining, NULL as 0 and rounded half to even, is negative.
SELECT project_id, 'fdk' AS bucket, fdk_funding AS funding, fdk_remaining AS remaining FROM period_report
WHERE period = '2023-24' AND round_even(coalesce(fdk_funding, 0) - coalesce(fdk_remaining, 0), 0) < 0
UNION ALL
SELECT project_id, 'cc', cc_funding, cc_remaining FROM period_report
WHERE period = '2023-24' AND round_even(coalesce(cc_funding, 0) - coalesce(cc_remaining, 0), 0) < 0
UNION ALL
SELECT project_id, 'eo', eo_funding, eo_remaining FROM period_report
WHERE period = '2023-24' AND round_even(coalesce(eo_funding, 0) - coalesce(eo_remaining, 0), 0) < 0
