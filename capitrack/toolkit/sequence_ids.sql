-- History rows numbered per project and keyed <project>|<n>.
SELECT seq, project_id, date_meeting, row_number() OVER w AS event_number, project_id || '|' || CAST(row_number() OVER w AS VARCHAR) AS event_id
FROM (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR)) AS _d FROM history) h WINDOW w AS (PARTITION BY project_id ORDER BY date_meeting ASC NULLS LAST, date_harvest ASC NULLS LAST, seq ASC NULLS LAST, _d ASC)
