-- Key values of (project_id, date_meeting) that occur more than once.
SELECT project_id, date_meeting, count(*) AS rows FROM history
GROUP BY project_id, date_meeting HAVING count(*) > 1
