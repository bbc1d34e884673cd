-- Three-tier tender status with grandfathering before 2025-07-01.
WITH active AS (
  SELECT p.project_id FROM projects p JOIN project_status s USING (project_id)
  WHERE s.primary_capital_project AND s.construction_status = 'In Progress'
), snap AS (
  SELECT * FROM (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR, date_site_purchase::VARCHAR, date_construction::VARCHAR, date_substantial_completion::VARCHAR, date_opening::VARCHAR, date_completion::VARCHAR)) AS _d FROM history) h
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) = 1
), lc AS (
  SELECT * FROM commitments
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY TRY_CAST(split_part(event_id, '|', -1) AS BIGINT) DESC NULLS LAST, event_id DESC) = 1
), built AS (
  SELECT a.project_id, coalesce(s.date_construction, c.date_construction) AS date_construction
  FROM active a LEFT JOIN snap s ON s.project_id = a.project_id LEFT JOIN lc c ON c.project_id = a.project_id
), ev AS (
  SELECT project_id, event_number, event_date, contains(event_type, 'Within') AS within_budget,
         replace(event_type, ' (Within)', '') AS stage
  FROM project_events WHERE regexp_matches(event_type, '(?i)^ATP$|pre-tender|post-tender')
), best AS (
  SELECT * FROM ev
  QUALIFY row_number() OVER (PARTITION BY project_id, stage
          ORDER BY event_date DESC NULLS LAST, event_number ASC NULLS LAST, within_budget ASC) = 1
), piv AS (
  SELECT project_id,
    bool_or(stage = 'Pre-Tender Budget') AS has_pre, bool_or(stage = 'Post-Tender Budget') AS has_post,
    max(CASE WHEN stage = 'Pre-Tender Budget' THEN event_date END) AS pre_date,
    bool_or(CASE WHEN stage = 'Pre-Tender Budget' THEN within_budget END) AS pre_within,
    max(CASE WHEN stage = 'Post-Tender Budget' THEN event_date END) AS post_date,
    bool_or(CASE WHEN stage = 'Post-Tender Budget' THEN within_budget END) AS post_within
  FROM best GROUP BY project_id
), j AS (
  SELECT a.project_id, piv.*, coalesce(piv.has_pre OR piv.has_post, false) AS tender,
    coalesce(bt.date_construction < DATE '2025-07-01', false) AS grandfathered,
    coalesce(bt.date_construction < DATE '2026-04-01', false) AS began
  FROM active a LEFT JOIN piv USING (project_id) LEFT JOIN built bt USING (project_id)
)
SELECT project_id,
  CASE WHEN tender THEN
         CASE WHEN pre_date IS NOT NULL THEN strftime(pre_date, '%Y-%m-%d') || CASE WHEN pre_within THEN ' (Within Budget)' ELSE ' (Additional Funding)' END
              WHEN post_date IS NOT NULL THEN 'MISSING' ELSE 'Not yet submitted/reviewed' END
       WHEN grandfathered THEN 'Not Applicable' ELSE 'Not yet submitted/reviewed' END AS pre_tender_complete,
  CASE WHEN tender THEN
         CASE WHEN post_date IS NOT NULL THEN strftime(post_date, '%Y-%m-%d') || CASE WHEN post_within THEN ' (Within Budget)' ELSE ' (Additional Funding)' END
              WHEN began THEN 'MISSING' ELSE 'Not yet submitted/reviewed' END
       WHEN grandfathered THEN 'Not Applicable' ELSE 'Not yet submitted/reviewed' END AS post_tender_complete,
  CASE WHEN tender THEN NULL WHEN grandfathered THEN 'Not Applicable' ELSE 'Not Yet Known' END AS pretender_package_type,
  CASE WHEN tender THEN NULL WHEN grandfathered THEN 'Not Applicable' ELSE 'Not Yet Known' END AS posttender_package_type,
  CASE WHEN tender THEN NULL WHEN grandfathered THEN 'Not Applicable' ELSE 'Not yet submitted/reviewed' END AS pre_tender_documents_reviewed,
  CASE WHEN tender THEN NULL WHEN grandfathered THEN 'Not Applicable' ELSE 'Not yet submitted/reviewed' END AS post_tender_documents_reviewed
FROM j
