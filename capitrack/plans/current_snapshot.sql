-- Latest harvest (NULL oldest), then latest meeting, then greatest seq, per project.
SELECT project_id, date_meeting, date_harvest, seq, record_status, construction_status,
       date_construction, date_opening, cost_total
FROM (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR, record_status, construction_status, date_construction::VARCHAR, date_opening::VARCHAR, cost_total::VARCHAR)) AS _d FROM history) h
QUALIFY row_number() OVER (PARTITION BY project_id
        ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) = 1
