-- Days and fractional years from original date to ATP, and the ATP date a year earlier.
WITH d AS (SELECT project_id, date_ori, date_atp, least(date_ori, date_atp) AS s, greatest(date_ori, date_atp) AS e FROM projects),
w AS (SELECT *, year(e) - year(s) - CASE WHEN CAST(s + to_months(12 * (year(e) - year(s))) AS DATE) > e THEN 1 ELSE 0 END AS whole FROM d)
SELECT project_id, date_atp - date_ori AS days_to_atp, CAST(date_atp - INTERVAL 12 MONTH AS DATE) AS atp_year_before,
  CASE WHEN date_atp >= date_ori THEN 1 WHEN date_atp < date_ori THEN -1 END * (whole + (e - CAST(s + to_months(12 * whole) AS DATE)) / (CAST(s + to_months(12 * (whole + 1)) AS DATE) - CAST(s + to_months(12 * whole) AS DATE))::DOUBLE) AS years_to_atp FROM w
