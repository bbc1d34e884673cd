-- Pre-tender events in any case, plus events without a type.
SELECT project_id, event_id, event_type, event_date FROM project_events
WHERE regexp_matches(event_type, '(?i)pre-tender') OR event_type IS NULL
