-- Violations of the default rules over current report rows.
SELECT project_id, 'fdk_within_funding' AS rule, 'FDK remaining exceeds FDK funding' AS message FROM period_report
WHERE period = '2023-24' AND (fdk_remaining <= fdk_funding) = false
UNION ALL SELECT project_id, 'cost_over_funding', 'total cost exceeds total funding' FROM period_report
WHERE period = '2023-24' AND (total_cost > total_funding) = true
UNION ALL SELECT project_id, 'opening_after_construction', 'opening date is before construction date' FROM period_report
WHERE period = '2023-24' AND (opening_date >= construction_date) = false
UNION ALL SELECT project_id, 'negative_savings', 'project savings are negative' FROM period_report
WHERE period = '2023-24' AND (project_savings < 0) = true
