-- Latest dated approval per stage and whether it was within budget.
WITH e AS (SELECT project_id, CASE WHEN event_type = 'ATP' THEN 'atp' WHEN regexp_matches(event_type, '(?i)pre-tender') THEN 'pretender' WHEN regexp_matches(event_type, '(?i)post-tender') THEN 'posttender' END AS stage, event_date, regexp_matches(event_type, 'Within') AS w FROM project_events WHERE event_date IS NOT NULL),
m AS (SELECT e.*, max(event_date) OVER (PARTITION BY project_id, stage) AS top FROM e WHERE stage IS NOT NULL)
SELECT project_id, max(event_date) FILTER (WHERE stage = 'atp') AS date_atp, max(w) FILTER (WHERE stage = 'atp' AND event_date = top) AS within_budget_atp, max(event_date) FILTER (WHERE stage = 'pretender') AS date_pretender, max(w) FILTER (WHERE stage = 'pretender' AND event_date = top) AS within_budget_pretender, max(event_date) FILTER (WHERE stage = 'posttender') AS date_posttender, max(w) FILTER (WHERE stage = 'posttender' AND event_date = top) AS within_budget_posttender
FROM m GROUP BY project_id
