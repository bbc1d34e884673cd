-- First harvest (NULL last), then smallest seq, per project and meeting.
SELECT project_id, date_meeting, date_harvest, seq, record_status, meeting_minutes, cost_total
FROM (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR, record_status, meeting_minutes, cost_total::VARCHAR)) AS _d FROM history) h
QUALIFY row_number() OVER (PARTITION BY project_id, date_meeting
        ORDER BY date_harvest ASC NULLS LAST, seq ASC, _d ASC) = 1
