-- Report columns under storage names and types.
SELECT project_id, period, project_catigory AS project_category, ori_sy AS ori_school_year,
  TRY_CAST(total_funding AS DECIMAL(18,2)) AS funding_total
FROM period_report
