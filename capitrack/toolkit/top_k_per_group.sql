-- Three most recent history rows per project.
SELECT project_id, rank, seq, date_meeting FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY date_meeting DESC NULLS LAST, date_harvest DESC NULLS LAST, seq DESC NULLS LAST, _d DESC) AS rank FROM (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR)) AS _d FROM history) h) r WHERE rank <= 3
