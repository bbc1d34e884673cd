-- Status from milestone dates against the meeting date.
SELECT seq, project_id, date_meeting,
  CASE WHEN date_completion <= date_meeting THEN 'Complete'
       WHEN date_opening <= date_meeting THEN 'Open'
       WHEN date_construction <= date_meeting THEN 'Under Construction'
       WHEN date_construction > date_meeting THEN 'Planning' END AS construction_status
FROM history
