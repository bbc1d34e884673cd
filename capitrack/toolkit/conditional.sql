-- Approval stage and budget wording per event.
SELECT project_id, event_id, event_type, CASE WHEN regexp_matches(event_type, '(?i)post-tender') THEN 'post-tender' WHEN regexp_matches(event_type, '(?i)pre-tender') THEN 'pre-tender' WHEN event_type = 'ATP' THEN 'ATP' WHEN regexp_matches(event_type, '(?i)funding') THEN 'funding' ELSE 'other' END AS stage,
  CASE WHEN regexp_matches(event_type, 'Within') THEN 'Within Budget' WHEN regexp_matches(event_type, '(?i)tender') THEN 'Additional Funding' END AS budget
FROM project_events
