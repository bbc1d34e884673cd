-- Rows at their project's latest meeting.
SELECT project_id, seq, date_meeting, coalesce(date_meeting = max(date_meeting) OVER (PARTITION BY project_id), false) AS is_latest FROM history
