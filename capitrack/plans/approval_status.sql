-- Tender approval status per active project.
WITH active AS (
  SELECT p.project_id FROM projects p JOIN project_status s USING (project_id)
  WHERE s.primary_capital_project AND s.construction_status = 'In Progress'
), snap AS (
  SELECT project_id, date_construction FROM (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR, date_construction::VARCHAR)) AS _d FROM history) h
  QUALIFY row_number() OVER (PARTITION BY project_id
          ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) = 1
), ev AS (
  SELECT project_id, event_number, event_date,
         contains(event_type, 'Within') AS within_budget,
         replace(event_type, ' (Within)', '') AS stage
  FROM project_events
  WHERE regexp_matches(event_type, '(?i)^ATP$|pre-tender|post-tender')
), best AS (
  SELECT * FROM ev
  QUALIFY row_number() OVER (PARTITION BY project_id, stage
          ORDER BY event_date DESC NULLS LAST, event_number ASC NULLS LAST, within_budget ASC) = 1
), piv AS (
  SELECT project_id,
    max(CASE WHEN stage = 'ATP' THEN event_date END) AS atp_date,
    max(CASE WHEN stage = 'Pre-Tender Budget' THEN event_date END) AS pre_date,
    bool_or(CASE WHEN stage = 'Pre-Tender Budget' THEN within_budget END) AS pre_within,
    max(CASE WHEN stage = 'Post-Tender Budget' THEN event_date END) AS post_date,
    bool_or(CASE WHEN stage = 'Post-Tender Budget' THEN within_budget END) AS post_within
  FROM best GROUP BY project_id
)
SELECT a.project_id,
  CASE WHEN pre_date IS NOT NULL AND pre_within THEN strftime(pre_date, '%Y-%m-%d') || ' (Within Budget)'
       WHEN pre_date IS NOT NULL THEN strftime(pre_date, '%Y-%m-%d') || ' (Additional Funding)'
       WHEN atp_date IS NOT NULL THEN 'Not Necessary'
       WHEN s.date_construction < DATE '2026-04-01' THEN 'MISSING'
       ELSE 'Not Yet Approved' END AS pre_tender_complete,
  CASE WHEN post_date IS NOT NULL AND post_within THEN strftime(post_date, '%Y-%m-%d') || ' (Within Budget)'
       WHEN post_date IS NOT NULL THEN strftime(post_date, '%Y-%m-%d') || ' (Additional Funding)'
       WHEN atp_date IS NOT NULL THEN 'Not Necessary'
       WHEN s.date_construction < DATE '2026-04-01' THEN 'MISSING'
       ELSE 'Not Yet Approved' END AS post_tender_complete
FROM active a LEFT JOIN piv USING (project_id) LEFT JOIN snap s USING (project_id)
