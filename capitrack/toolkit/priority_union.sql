-- Status from the status table, else from the current history row.
SELECT project_id, construction_status, date_construction, date_opening, 'project_status' AS source FROM project_status
UNION ALL
SELECT project_id, construction_status, date_construction, date_opening, 'history' FROM (SELECT * EXCLUDE (_d) FROM (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR, construction_status, date_construction::VARCHAR, date_opening::VARCHAR)) AS _d FROM history) h
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY date_harvest DESC NULLS LAST, date_meeting DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) = 1) s
WHERE project_id NOT IN (SELECT project_id FROM project_status)
