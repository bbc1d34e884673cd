-- Cost ratio, rounded half to even, cost in thousands rounded up, and whether the parts add up.
SELECT project_id, period, CASE WHEN total_funding <> 0 THEN total_cost::DOUBLE / total_funding::DOUBLE END AS cost_ratio, round_even(CASE WHEN total_funding <> 0 THEN total_cost::DOUBLE / total_funding::DOUBLE END, 2) AS cost_ratio_rounded, ceil(total_cost / 1000) AS cost_thousands,
  abs((coalesce(lp_funding, 0) + coalesce(cp_funding, 0) + coalesce(fdk_funding, 0) + coalesce(cc_funding, 0) + coalesce(eo_funding, 0) + coalesce(chr_funding, 0) + coalesce(other_funding, 0))::DOUBLE - total_funding::DOUBLE) < 1.5e-8 AS parts_add_up FROM period_report
