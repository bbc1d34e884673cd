-- First and last history row per project.
SELECT project_id, first(seq ORDER BY date_meeting ASC NULLS LAST, date_harvest ASC NULLS LAST, seq ASC NULLS LAST, _d ASC) AS first_seq, first(date_meeting ORDER BY date_meeting ASC NULLS LAST, date_harvest ASC NULLS LAST, seq ASC NULLS LAST, _d ASC) AS first_meeting,
  first(seq ORDER BY date_meeting DESC, (date_harvest IS NULL) DESC, date_harvest DESC, seq DESC, _d DESC) AS last_seq,
  first(date_meeting ORDER BY date_meeting DESC, (date_harvest IS NULL) DESC, date_harvest DESC, seq DESC, _d DESC) AS last_meeting
FROM (SELECT *, md5(concat_ws(chr(1), project_id, date_harvest::VARCHAR, date_meeting::VARCHAR, seq::VARCHAR)) AS _d FROM history) h GROUP BY project_id
