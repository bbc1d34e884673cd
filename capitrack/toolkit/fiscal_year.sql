-- Fiscal year label of the ATP date (years start in April).
SELECT project_id, date_atp, CAST(year(date_atp - INTERVAL 3 MONTH) AS VARCHAR) || '-' || lpad(CAST((year(date_atp - INTERVAL 3 MONTH) + 1) % 100 AS VARCHAR), 2, '0') AS fiscal_year FROM projects
