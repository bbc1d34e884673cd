-- Refreshed status beside the first commitment's dates.
WITH snap AS (
  SELECT * FROM (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR, construction_status, date_construction::VARCHAR, date_opening::VARCHAR)) AS _d FROM history) h
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) = 1
), r AS (
  SELECT project_id,
    CASE WHEN construction_status = 'Cancelled' THEN 'Cancelled'
         WHEN DATE '2026-04-01' > date_opening THEN 'Complete'
         WHEN DATE '2026-04-01' > date_construction THEN 'Under Construction'
         WHEN DATE '2026-04-01' <= date_construction THEN 'Planning'
         ELSE construction_status END AS construction_status,
    date_construction, date_opening
  FROM snap
), rs AS (
  SELECT coalesce(r.project_id, s.project_id) AS project_id,
    coalesce(r.construction_status, s.construction_status) AS construction_status,
    coalesce(r.date_construction, s.date_construction) AS date_construction,
    coalesce(r.date_opening, s.date_opening) AS date_opening
  FROM r FULL OUTER JOIN project_status s ON r.project_id = s.project_id
), fc AS (
  SELECT project_id, date_construction, date_opening FROM commitments
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY TRY_CAST(split_part(event_id, '|', -1) AS BIGINT) ASC NULLS LAST, event_id) = 1
)
SELECT rs.project_id, rs.construction_status, rs.date_construction, rs.date_opening,
  p.scope_otg_added, p.scope_cc_spaces_added,
  fc.date_construction AS baseline_date_construction, fc.date_opening AS baseline_date_opening,
  coalesce(p.project_category = 'Child Care', false) AS cc_standalone
FROM rs JOIN projects p ON p.project_id = rs.project_id
LEFT JOIN fc ON fc.project_id = rs.project_id
