-- Events on each project's latest event date.
SELECT project_id, event_id, event_type, event_date FROM project_events WHERE event_date IS NOT NULL
QUALIFY rank() OVER (PARTITION BY project_id ORDER BY event_date DESC) = 1
