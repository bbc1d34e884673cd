-- Events of projects with several events and an ATP.
SELECT project_id, event_id, event_type, event_date FROM project_events WHERE project_id IN (
  SELECT project_id FROM project_events GROUP BY project_id HAVING count(*) > 1 AND coalesce(bool_or(event_type = 'ATP'), false))
